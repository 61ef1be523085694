"""Generic table changes: conform, insert-ignore, upsert, stamping."""

from __future__ import annotations

from cohort_analytics.operators import merge

from builders import table


def test_conform_adds_missing_columns_with_defaults(spark):
    old = spark.createDataFrame([(1, "Ada Example", "ADM-001001")],
                                "id long, full_name string, admission_number string")
    out = merge.conform_schema(old, "students")
    row = out.collect()[0]
    assert out.columns == table(spark, "students", []).columns
    assert (row.status, row.class_id, row.notes) == ("active", None, None)


def test_insert_ignore_keeps_existing_and_first_new(spark):
    subjects = spark.createDataFrame([(1, "English")], "id long, name string")
    rows = spark.createDataFrame([(9, "English", 1), (2, "Numeracy", 2), (3, "Numeracy", 3)],
                                 "id long, name string, request_id long")
    out = merge.insert_ignore(subjects, rows, ["name"])
    assert sorted((r.id, r.name) for r in out.collect()) == [(1, "English"), (2, "Numeracy")]
    again = merge.insert_ignore(out, rows, ["name"])
    assert again.count() == 2


def test_upsert_overwrites_named_columns_and_keeps_id(spark):
    classes = spark.createDataFrame([(100, "Year One", 30, 1)],
                                    "id long, name string, capacity int, level_order int")
    rows = spark.createDataFrame([(None, "Year One", 35, 1, 1), (None, "Year One", 40, 1, 2),
                                  (None, "Year Two", 40, 2, 3)],
                                 "id long, name string, capacity int, level_order int, "
                                 "request_id long")
    out = {r.name: (r.id, r.capacity) for r in
           merge.upsert(classes, rows, ["name"], ["capacity"]).collect()}
    assert out == {"Year One": (100, 40), "Year Two": (101, 40)}


def test_import_students_twice_inserts_nobody_again(spark):
    students = table(spark, "students", [
        {"id": 1, "full_name": "Ada Example", "admission_number": "ADM-001", "class_id": 5, "status": "graduated",
         "parent_contact": "x", "gender": "female"},
        {"id": 2, "full_name": "Bo Example", "admission_number": "ADM-002", "status": "active"}])
    # made-up export rows: two for one number, one new, one without a number
    export = spark.createDataFrame(
        [("Ada E", "ADM-001", 7, None, 1), ("Ada Ex", "ADM-001", None, None, 2), ("Cy", "OLD-9", 7, "y", 3),
         ("Di", None, 7, "y", 4)],
        "full_name string, admission_number string, class_id long, parent_contact string, export_row long")
    first = merge.import_students(export, students, 1, "2027-01-01 00:00:00")
    rows = {r.admission_number: r for r in first.collect()}
    assert {k: (r.outcome, r.existing_id, r.id) for k, r in rows.items()} == {
        "ADM-001": ("updated", 1, 1), "ADM-002": ("kept", 2, 2), "OLD-9": ("inserted", None, 3)}
    ada, new = rows["ADM-001"], rows["OLD-9"]
    assert (ada.full_name, ada.class_id, ada.parent_contact, ada.status, ada.gender, ada.created_by) == (
        "Ada Ex", None, None, "graduated", "female", None)
    assert (new.status, new.created_by, new.gender, new.class_id) == ("active", 1, None, 7)
    again = merge.import_students(export, first.drop("outcome", "existing_id"), 1, "2027-01-02 00:00:00")
    assert {r.outcome for r in again.collect()} == {"updated", "kept"}


def test_stamp_rows_only_touches_columns_a_table_has(spark):
    payments = table(spark, "fee_payments", [{"id": 1, "recorded_by": None},
                                             {"id": 2, "recorded_by": 5}])
    out = {r.id: r.recorded_by for r in
           merge.stamp_rows(payments, "fee_payments", 9, "2027-01-01 00:00:00").collect()}
    assert out == {1: 9, 2: 5}
    marks = table(spark, "marks", [{"id": 1, "updated_by": 5}])
    row = merge.stamp_rows(marks, "marks", 9, "2027-01-01 00:00:00", updating=True).collect()[0]
    assert row.updated_by == 9 and row.updated_at is not None


def test_scan_table_projects_and_filters(spark, sf001):
    from cohort_analytics.sources.tables import scan_table
    df = scan_table(spark, sf001, "students", ["id", "status"], {"status": ["active"]})
    assert df.columns == ["id", "status"]
    assert {r.status for r in df.collect()} == {"active"}
    assert scan_table(spark, sf001, "students", ["id"], {"id": []}).count() == 0


def test_validate_records_reports_the_first_failing_field(spark):
    from cohort_analytics.operators.intake import validate_records
    # made-up form submissions for the test
    raw = spark.createDataFrame(
        [("Ada Example", "ada@example.invalid", "12", "male"),
         (" B ", "not-an-email", "x", "male"),
         ("Cy Example", "cy@example.invalid", "-3", "Male"),
         ("Di Example", "  ", "", None)],
        "full_name string, email string, capacity string, gender string")
    rules = [{"field": "full_name", "required": True, "min_length": 2},
             {"field": "email", "email": True},
             {"field": "capacity", "type": "int", "positive": True},
             {"field": "gender", "enum": ["male", "female", "other"]}]
    rows = validate_records(raw, rules).collect()
    assert [r.error for r in rows] == [None, "full_name", "capacity", None]
    assert (rows[0].capacity, rows[3].email, rows[3].capacity) == (12, None, None)
