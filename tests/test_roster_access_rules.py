"""Search cleaning and wildcards, numbering, roles from metadata, scoping."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohort_analytics.functions.sequence import global_ordinal
from cohort_analytics.functions.text import clean_search_text
from cohort_analytics.operators import access, intake, roster

from builders import table


def test_search_text_cleaning():
    assert clean_search_text("  Mar%! ") == "Mar"
    assert clean_search_text("%%%") == ""
    assert clean_search_text("O'Neil") == "ONeil"
    assert clean_search_text("Zoë_ßΩ") == "Zoë_ß"


def test_underscore_is_a_wildcard_and_empty_query_filters_nothing(spark):
    directory = spark.createDataFrame(
        [(1, "A-B Smith", "ADM-000001", None, None, None, "active", 10),
         (2, "Other Name", "ADM-000002", None, "0711 a_b", None, "active", 10),
         (3, "Nobody", "ADM-000003", None, None, None, "inactive", None)],
        "id long, full_name string, admission_number string, parent_name string, "
        "parent_phone string, class_name string, status string, class_id long")
    assert {r.id for r in roster.search_students(directory, "a_b").collect()} == {1, 2}
    assert roster.search_students(directory, "%%%").count() == 3
    # a teacher without a status filter sees active students only
    assert roster.search_students(directory, "", role="TEACHER").count() == 2


def test_page_below_one_is_page_one(spark):
    matches = spark.createDataFrame([(i, f"N{i:02d}", "", None, "active") for i in range(30)],
                                    "id long, full_name string, admission_number string, "
                                    "class_name string, status string")
    first = roster.student_page(matches, page=0, size=12).collect()
    assert [r.row_number for r in first] == list(range(1, 13))
    last = roster.student_page(matches, page=3, size=12).collect()
    assert [r.row_number for r in last] == list(range(25, 31))


def test_admission_numbers_never_truncate(spark):
    req = spark.range(3).select(F.col("id").alias("request_id"))
    got = [r.admission_number for r in
           intake.assign_admission_numbers(req, 999999).orderBy("request_id").collect()]
    assert got == ["ADM-1000000", "ADM-1000001", "ADM-1000002"]
    low = intake.assign_admission_numbers(req.limit(1), 5).collect()[0].admission_number
    assert low == "ADM-001001"


def test_global_ordinal_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k"))
    out = global_ordinal(df, [F.col("k")], partitions=5).collect()
    assert sorted(r.ordinal for r in out) == list(range(1, 5001))
    assert all(r.ordinal == r.k + 1 for r in out)


def test_roles_and_names_from_metadata(spark):
    # made-up sign-in accounts and metadata for the test
    users = table(spark, "staff_users", [
        {"id": 1, "email": "one@example.invalid", "raw_user_meta_data":
            '{"full_name": "Una", "role": "OWNER"}'},
        {"id": 2, "email": "two@example.invalid", "raw_user_meta_data": '{"role": "teacher"}'},
        {"id": 3, "email": "three@example.invalid", "raw_user_meta_data": '{"full_name": "Tr'},
        {"id": 4, "email": "four@example.invalid", "raw_user_meta_data": None},
        {"id": 5, "email": "five@example.invalid",
         "raw_user_meta_data": '{"full_name": null, "role": null}'},
        {"id": 6, "email": "six@example.invalid", "raw_user_meta_data": '{"full_name": ""}'}])
    profiles = table(spark, "staff_profiles", [{"id": 4, "full_name": None, "role": "OWNER"}])
    roles = {r.id: (r.role, r.full_name, r.has_profile)
             for r in access.resolve_roles(users, profiles).collect()}
    assert roles == {1: ("OWNER", "Una", False), 2: ("TEACHER", None, False),
                     3: ("TEACHER", None, False), 4: ("OWNER", None, True),
                     5: ("TEACHER", None, False), 6: ("TEACHER", "", False)}
    derived = {r.id: (r.outcome, r.role, r.full_name)
               for r in access.derive_profiles(users, profiles).collect()}
    assert derived == {1: ("created", "OWNER", "Una"), 2: ("rejected", None, None),
                       3: ("created", "TEACHER", "three"), 4: ("exists", "OWNER", None),
                       5: ("created", "TEACHER", "five"), 6: ("created", "TEACHER", "")}


def test_scoping_rules(spark):
    profiles = table(spark, "staff_profiles", [
        {"id": 1, "role": "OWNER", "is_active": None},
        {"id": 2, "role": "TEACHER", "is_active": True},
        {"id": 3, "role": "TEACHER", "is_active": False}])
    assignments = table(spark, "class_assignments", [
        {"id": 1, "teacher_id": 2, "class_id": 10}, {"id": 2, "teacher_id": 2, "class_id": 10},
        {"id": 3, "teacher_id": 3, "class_id": 10}])
    students = table(spark, "students", [{"id": 7, "class_id": 10}, {"id": 8, "class_id": None}])
    pairs = {(r.user_id, r.student_id, r.via_owner) for r in
             access.teacher_visible_students(profiles, assignments, students, salts=3).collect()}
    assert pairs == {(1, 7, True), (1, 8, True), (2, 7, False)}


def test_grouped_ordinal_restarts_per_group_across_partitions(spark):
    from cohort_analytics.functions.sequence import grouped_ordinal
    df = spark.range(0, 3000, numPartitions=5).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7 % 3000).alias("k"))
    df = df.unionByName(spark.createDataFrame([(None, 1), (None, 2)], "g long, k long"))
    out = grouped_ordinal(df, ["g"], [F.col("k").desc()], partitions=7).collect()
    for g in (0, 1, 2, None):
        rows = sorted((r for r in out if r.g == g), key=lambda r: -r.k)
        assert [r.ordinal for r in rows] == list(range(1, len(rows) + 1))


def test_scope_students_for_one_user(spark):
    profiles = table(spark, "staff_profiles", [
        {"id": 1, "role": "OWNER"}, {"id": 2, "role": "TEACHER"},
        {"id": 3, "role": "OWNER", "is_active": False}])
    assignments = table(spark, "class_assignments", [{"id": 1, "teacher_id": 2, "class_id": 10}])
    students = table(spark, "students", [{"id": 7, "class_id": 10}, {"id": 8, "class_id": 11}])
    seen = {u: {r.id for r in access.scope_students(students, profiles, assignments, u).collect()}
            for u in (1, 2, 3, 4)}
    assert seen == {1: {7, 8}, 2: {7}, 3: set(), 4: set()}


def test_scope_rows_follow_the_read_rules(spark):
    profiles = table(spark, "staff_profiles", [
        {"id": 1, "role": "OWNER"}, {"id": 2, "role": "TEACHER"},
        {"id": 3, "role": "TEACHER", "is_active": False}])
    assignments = table(spark, "class_assignments", [
        {"id": 1, "teacher_id": 2, "class_id": 10}, {"id": 2, "teacher_id": 3, "class_id": 11}])
    students = table(spark, "students", [{"id": 7, "class_id": 10}, {"id": 8, "class_id": 11}])
    marks = table(spark, "marks", [{"id": 1, "student_id": 7}, {"id": 2, "student_id": 8}])
    bills = table(spark, "fee_accounts", [{"id": 1, "student_id": 7}])

    def ids(df, tbl, user):
        return {r.id for r in access.scope_rows(df, tbl, user, profiles, assignments,
                                                students).collect()}

    assert ids(marks, "marks", 1) == {1, 2}
    assert ids(marks, "marks", 2) == {1}
    assert ids(marks, "marks", 3) == set()
    assert ids(students, "students", 2) == {7}
    assert ids(profiles, "staff_profiles", 2) == {2}
    assert ids(assignments, "class_assignments", 2) == {1}
    assert ids(bills, "fee_accounts", 2) == set()
    assert ids(bills, "fee_accounts", 1) == {1}


def test_write_rules_per_table(spark):
    profiles = table(spark, "staff_profiles", [
        {"id": 1, "role": "OWNER"}, {"id": 2, "role": "TEACHER"},
        {"id": 3, "role": "TEACHER", "is_active": False}])
    assignments = table(spark, "class_assignments", [{"id": 1, "teacher_id": 2, "class_id": 10}])
    students = table(spark, "students", [{"id": 7, "class_id": 10}, {"id": 8, "class_id": 11}])

    def judge(tbl, rows, schema):
        req = spark.createDataFrame(rows, schema)
        return {r.request_id: (r.allowed, r.reason) for r in
                access.authorize_writes(req, tbl, profiles, assignments, students).collect()}

    st = judge("students", [(1, 2, "UPDATE", 10, 10), (2, 2, "UPDATE", 10, 11),
                            (3, 2, "DELETE", 10, None), (4, 1, "DELETE", 10, None),
                            (5, 3, "INSERT", None, 10), (6, 9, "INSERT", None, 10)],
               "request_id long, actor_id long, op string, old_class_id long, new_class_id long")
    assert st == {1: (True, "teacher_scope"), 2: (False, "out_of_scope"),
                  3: (False, "out_of_scope"), 4: (True, "owner"), 5: (False, "inactive"),
                  6: (False, "no_profile")}
    mk = judge("marks", [(1, 2, "UPDATE", 7), (2, 2, "INSERT", 8)],
               "request_id long, actor_id long, op string, student_id long")
    assert mk == {1: (True, "teacher_scope"), 2: (False, "out_of_scope")}
    pr = judge("staff_profiles", [(1, 2, "UPDATE", 2, False), (2, 2, "UPDATE", 2, True),
                                  (3, 1, "INSERT", 5, False), (4, 1, "UPDATE", 2, True)],
               "request_id long, actor_id long, op string, target_id long, role_change boolean")
    assert pr == {1: (True, "teacher_scope"), 2: (False, "out_of_scope"),
                  3: (False, "forbidden"), 4: (True, "owner")}
    fees = judge("fee_payments", [(1, 2, "INSERT"), (2, 1, "INSERT")],
                 "request_id long, actor_id long, op string")
    assert fees == {1: (False, "out_of_scope"), 2: (True, "owner")}
    audit = judge("audit_logs", [(1, 1, "INSERT")], "request_id long, actor_id long, op string")
    assert audit == {1: (False, "forbidden")}
