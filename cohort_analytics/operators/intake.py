"""Bulk intake: admission numbers, student registration and edits, class loads, marks.

Where the forms handle one record per call, these operators take a table of
requests and return one outcome per request; the first failing rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import append_ids, global_ordinal
from ..functions.text import blank_to_null, trim_ws
from ..sources.sinks import materialize
from .access import active_profiles
from .changes import distinct_changes
from ..functions.times import instant, utc_date, utc_text


def admission_number(n: Column) -> Column:
    """'ADM-' and the number zero-padded to at least six digits, never truncated."""
    return F.format_string("ADM-%06d", n)


def assign_admission_numbers(requests: DataFrame, last: Column | int) -> DataFrame:
    """Consecutive numbers after ``last`` in request_id order (never below 1001)."""
    start = F.greatest(F.lit(last) if isinstance(last, int) else last, F.lit(1000))
    numbered = global_ordinal(requests.select("request_id"), [F.col("request_id")], "_n")
    return numbered.select("request_id",
                           admission_number(start + F.col("_n")).alias("admission_number"))


def last_admission_number(students: DataFrame) -> Column:
    """The largest number issued so far (a scalar subquery over students)."""
    n = F.regexp_extract(F.col("admission_number"), r"^ADM-(\d+)$", 1)
    return students.select(F.coalesce(F.max(F.nullif(n, F.lit("")).cast("bigint")),
                                      F.lit(0))).scalar()


def _may_write(actor_col: str, class_col: str, profiles: DataFrame,
               assignments: DataFrame, df: DataFrame) -> DataFrame:
    """Adds ``_allowed``: the actor has an active profile and is an OWNER, or a
    TEACHER assigned to the (non-NULL) class."""
    p = active_profiles(profiles).select(F.col("id").alias("_pid"), F.col("role").alias("_role"))
    a = assignments.select(F.col("teacher_id").alias("_t"), F.col("class_id").alias("_c"),
                           F.lit(True).alias("_assigned")).dropDuplicates(["_t", "_c"])
    j = (df.join(p, df[actor_col] == p["_pid"], "left")
         .join(a, (df[actor_col] == a["_t"]) & (df[class_col] == a["_c"]), "left"))
    allowed = (F.col("_role") == "OWNER") | (
        (F.col("_role") == "TEACHER") & F.coalesce(F.col("_assigned"), F.lit(False)))
    return (j.withColumn("_allowed", F.coalesce(allowed, F.lit(False)))
            .drop("_pid", "_role", "_t", "_c", "_assigned"))


def _unarchived_per_class(structures: DataFrame) -> DataFrame:
    return (structures.where(~F.coalesce(F.col("archived"), F.lit(False)))
            .groupBy(F.col("class_id").alias("_sc")).agg(F.count("*").alias("_ns")))


def register_students(changes: DataFrame, students: DataFrame, classes: DataFrame,
                      profiles: DataFrame, assignments: DataFrame,
                      structures: DataFrame) -> DataFrame:
    """Judge registrations (INSERT changes): name, class, the actor's rights.

    Registered requests get the next admission numbers in change_id order.
    Returns request_id, outcome, admission_number, accounts_created and the
    cleaned fields of the new student.
    """
    req = distinct_changes(changes).where(F.col("op") == "INSERT").select(
        F.col("change_id").alias("request_id"), F.col("changed_by").alias("actor_id"),
        trim_ws("after.full_name").alias("full_name"), F.col("after.class_id").alias("class_id"),
        F.coalesce(blank_to_null("after.status"), F.lit("active")).alias("status"),
        blank_to_null("after.parent_phone").alias("parent_phone"),
        blank_to_null("after.notes").alias("notes"))
    known = classes.select(F.col("id").alias("_kc"))
    j = _may_write("actor_id", "class_id", profiles, assignments,
                   req.join(known, req["class_id"] == known["_kc"], "left"))
    outcome = (F.when(F.coalesce(F.char_length("full_name"), F.lit(0)) < 2, F.lit("bad_name"))
               .when(F.col("class_id").isNotNull() & F.col("_kc").isNull(), F.lit("unknown_class"))
               .when(~F.col("_allowed"), F.lit("denied"))
               .otherwise(F.lit("registered")))
    judged = j.withColumn("outcome", outcome).drop("_kc", "_allowed")
    ok = judged.where(F.col("outcome") == "registered")
    numbers = assign_admission_numbers(ok, last_admission_number(students))
    per_class = _unarchived_per_class(structures)
    return (judged.join(numbers, "request_id", "left")
            .join(per_class, F.col("class_id") == per_class["_sc"], "left")
            .withColumn("accounts_created",
                        F.when(F.col("outcome") == "registered",
                               F.coalesce(F.col("_ns"), F.lit(0))).otherwise(F.lit(0))
                        .cast("bigint"))
            .drop("_sc", "_ns"))


def registered_rows(judged: DataFrame, students: DataFrame, as_of) -> DataFrame:
    """New student rows for registered requests, with new ids."""
    ts = instant(as_of)
    ok = judged.where(F.col("outcome") == "registered")
    rows = ok.select("full_name", "admission_number", "class_id", "status", "parent_phone",
                     "notes", F.col("actor_id").alias("created_by"), "request_id")
    rows = append_ids(rows, students, [F.col("request_id")])
    fill = {c: F.col(c) for c in rows.columns}
    fill.update({"date_joined": utc_date(as_of), "created_at": ts, "updated_at": ts})
    return rows.select(*[fill[c].alias(c) if c in fill
                         else F.lit(None).cast(students.schema[c].dataType).alias(c)
                         for c in students.columns])


def update_students(changes: DataFrame, students: DataFrame, classes: DataFrame,
                    profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Judge edits (UPDATE changes); the last valid edit per student is final.

    A TEACHER must hold the student's current class and may not change it.
    """
    req = distinct_changes(changes).where(F.col("op") == "UPDATE").select(
        F.col("change_id").alias("request_id"), "student_id",
        F.col("changed_by").alias("actor_id"),
        blank_to_null("after.full_name").alias("full_name"),
        F.col("after.class_id").alias("class_id"), blank_to_null("after.status").alias("status"),
        blank_to_null("after.parent_phone").alias("parent_phone"),
        blank_to_null("after.notes").alias("notes"))
    st = students.select(F.col("id").alias("_sid"), F.col("class_id").alias("current_class_id"))
    known = classes.select(F.col("id").alias("_kc"))
    j = (req.join(st, req["student_id"] == st["_sid"], "left")
         .join(known, req["class_id"] == known["_kc"], "left"))
    j = _may_write("actor_id", "current_class_id", profiles, assignments, j)
    p = profiles.select(F.col("id").alias("_pid2"), F.col("role").alias("_role2"))
    j = j.join(p, j["actor_id"] == p["_pid2"], "left")
    teacher_moves = (F.col("_role2") != "OWNER") & \
        ~F.col("class_id").eqNullSafe(F.col("current_class_id"))
    outcome = (F.when(F.col("_sid").isNull(), F.lit("unknown_student"))
               .when(F.coalesce(F.char_length("full_name"), F.lit(0)) < 2, F.lit("bad_name"))
               .when(F.col("class_id").isNotNull() & F.col("_kc").isNull(), F.lit("unknown_class"))
               .when(~F.col("_allowed") | F.coalesce(teacher_moves, F.lit(False)), F.lit("denied"))
               .otherwise(F.lit("updated")))
    judged = j.withColumn("outcome", outcome)
    last = (judged.where(F.col("outcome") == "updated")
            .groupBy(F.col("student_id").alias("_ls")).agg(F.max("request_id").alias("_last")))
    judged = judged.join(last, judged["student_id"] == last["_ls"], "left")
    return (judged.withColumn("is_final", F.coalesce(F.col("request_id") == F.col("_last"),
                                                     F.lit(False)))
            .select("request_id", "student_id", "outcome", "is_final", "actor_id", "full_name",
                    "class_id", "status", "parent_phone", "notes", "current_class_id"))


def apply_updates(students: DataFrame, judged: DataFrame, as_of) -> DataFrame:
    """Students with the final edit of each student applied."""
    fin = judged.where(F.col("is_final")).select(
        F.col("student_id").alias("_u"), *[F.col(c).alias(f"_new_{c}") for c in
                                           ("full_name", "class_id", "status", "parent_phone",
                                            "notes")])
    j = students.join(fin, students["id"] == fin["_u"], "left")
    hit = F.col("_u").isNotNull()
    repl = {c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c))
            for c in ("full_name", "class_id", "status", "parent_phone", "notes")}
    repl["updated_at"] = F.when(hit, instant(as_of)).otherwise(F.col("updated_at"))
    return j.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in students.columns])


def load_classes(requests: DataFrame, classes: DataFrame) -> DataFrame:
    """Judge class requests (request_id, name, capacity text, level_order).

    Field rules first (bad_name, bad_capacity, bad_level), then uniqueness
    against the table and against earlier *created* requests, in request_id
    order. A request can only be blocked by an earlier one that is itself
    created, so each round decides every request with no undecided earlier
    rival; rounds repeat until all are decided. The earliest open request has no
    such rival, so every round decides at least one.
    """
    cap_text = trim_ws("capacity")
    r = requests.select("request_id", trim_ws("name").alias("name"), "level_order",
                        F.when(cap_text == "", F.lit(None)).otherwise(cap_text).alias("_cap"))
    cap_ok = F.col("_cap").isNull() | (F.col("_cap").rlike(r"^[0-9]+$")
                                       & (F.col("_cap").cast("decimal(38,0)") > 0))
    names = classes.select(F.col("name").alias("_en"), F.lit(True).alias("_name_taken")) \
        .dropDuplicates(["_en"])
    levels = classes.select(F.col("level_order").alias("_el"), F.lit(True).alias("_level_taken")) \
        .dropDuplicates(["_el"])
    j = (r.join(names, r["name"] == names["_en"], "left")
         .join(levels, r["level_order"] == levels["_el"], "left"))
    first = (F.when(F.coalesce(F.char_length("name"), F.lit(0)) < 2, F.lit("bad_name"))
             .when(~cap_ok, F.lit("bad_capacity"))
             .when(F.coalesce(F.col("level_order") < 0, F.lit(True)), F.lit("bad_level"))
             .when(F.col("_name_taken").isNotNull(), F.lit("duplicate_name"))
             .when(F.col("_level_taken").isNotNull(), F.lit("duplicate_level")))
    state = j.select("request_id", "name", "level_order", first.alias("outcome"))
    while state.where(F.col("outcome").isNull()).limit(1).count():
        def earliest(key: str, tag: str) -> DataFrame:
            made, undecided = F.col("outcome") == "created", F.col("outcome").isNull()
            return (state.where(made | undecided).groupBy(key)
                    .agg(F.min(F.when(made, F.col("request_id"))).alias(f"_{tag}_made"),
                         F.min(F.when(undecided, F.col("request_id"))).alias(f"_{tag}_open")))

        def before(column: str) -> Column:
            return F.coalesce(F.col(column) < F.col("request_id"), F.lit(False))

        decided = (state.where(F.col("outcome").isNull())
                   .join(earliest("name", "name"), "name").join(earliest("level_order", "level"), "level_order")
                   .select("request_id", F.when(before("_name_made"), F.lit("duplicate_name"))
                           .when(before("_name_open"), F.lit(None))
                           .when(before("_level_made"), F.lit("duplicate_level"))
                           .when(~before("_level_open"), F.lit("created")).alias("_new")))
        state = (state.join(decided, "request_id", "left")
                 .withColumn("outcome", F.coalesce(F.col("outcome"), F.col("_new")))
                 .drop("_new"))
        state = materialize(state, "class_requests")
    return state.select("request_id", "name", F.col("level_order").cast("int"), "outcome")


def upsert_marks(requests: DataFrame, marks: DataFrame, students: DataFrame,
                 profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Judge marks (mark_id, student_id, subject_id, term, score, max_score, actor_id).

    Outcome: unknown_student, bad_score (< 0 or > 999.99), bad_max (<= 0),
    denied (not an active OWNER nor the TEACHER of the student's class),
    else updated (the (student, subject, term) mark exists) or inserted.
    """
    st = students.select(F.col("id").alias("_sid"), F.col("class_id").alias("_cls"))
    have = marks.select(F.col("student_id").alias("_ms"), F.col("subject_id").alias("_mj"),
                        F.col("term").alias("_mt"), F.lit(True).alias("_exists")) \
        .dropDuplicates(["_ms", "_mj", "_mt"])
    j = requests.join(st, requests["student_id"] == st["_sid"], "left")
    j = _may_write("actor_id", "_cls", profiles, assignments, j)
    j = j.join(have, (F.col("student_id") == F.col("_ms")) & (F.col("subject_id") == F.col("_mj"))
               & (F.col("term") == F.col("_mt")), "left")
    outcome = (F.when(F.col("_sid").isNull(), F.lit("unknown_student"))
               .when(F.coalesce((F.col("score") < 0) | (F.col("score") > 999.99), F.lit(True)),
                     F.lit("bad_score"))
               .when(F.coalesce(F.col("max_score") <= 0, F.lit(True)), F.lit("bad_max"))
               .when(~F.col("_allowed"), F.lit("denied"))
               .when(F.col("_exists").isNotNull(), F.lit("updated"))
               .otherwise(F.lit("inserted")))
    return j.select("mark_id", "student_id", "subject_id", "term",
                    F.col("score").try_cast("decimal(5,2)").alias("score"),
                    F.col("max_score").try_cast("decimal(5,2)").alias("max_score"),
                    "actor_id", outcome.alias("outcome"))


def winning_marks(judged: DataFrame) -> DataFrame:
    """The accepted request that counts for each mark: of several the one with the greatest mark_id."""
    accepted = judged.where(F.col("outcome").isin("updated", "inserted"))
    last = accepted.groupBy("student_id", "subject_id", "term").agg(F.max("mark_id").alias("mark_id"))
    return (accepted.join(last, ["student_id", "subject_id", "term", "mark_id"], "left_semi")
            .dropDuplicates(["student_id", "subject_id", "term"]))


def mark_audit_rows(marks: DataFrame, judged: DataFrame, as_of) -> DataFrame:
    """One audit row per changed mark, with its values before (NULL for a new mark) and after as JSON."""
    key, values = ["student_id", "subject_id", "term"], ["score", "max_score", "updated_by"]
    keep = {"ignoreNullFields": "false"}
    old = marks.dropDuplicates(key).select(
        *key, F.col("id").alias("_old_id"), F.to_json(F.struct(*key, *values), keep).alias("before_data"))
    new = winning_marks(judged).withColumn("updated_by", F.col("actor_id"))
    return new.join(old, key, "left").select(
        F.xxhash64(F.lit("marks"), *key, F.lit(utc_text(as_of))).alias("id"), F.lit("marks").alias("table_name"),
        F.coalesce("_old_id", "mark_id").alias("record_id"),
        F.when(F.col("_old_id").isNull(), "INSERT").otherwise("UPDATE").alias("action"),
        F.col("actor_id").alias("changed_by"), "before_data",
        F.to_json(F.struct(*key, *values), keep).alias("after_data"), instant(as_of).alias("created_at"))


def apply_marks(marks: DataFrame, judged: DataFrame, as_of) -> DataFrame:
    """Marks with updates applied and inserts appended (one row per student,
    subject and term); updated_by and updated_at stamped. Of several requests
    for one mark the greatest mark_id wins."""
    ts = instant(as_of)
    judged = winning_marks(judged)
    upd = (judged.where(F.col("outcome") == "updated")
           .select(F.col("student_id").alias("_s"), F.col("subject_id").alias("_j"),
                   F.col("term").alias("_t"), F.col("score").alias("_score"),
                   F.col("max_score").alias("_max"), F.col("actor_id").alias("_by")))
    j = marks.join(upd, (marks["student_id"] == upd["_s"]) & (marks["subject_id"] == upd["_j"])
                   & (marks["term"] == upd["_t"]), "left")
    hit = F.col("_s").isNotNull()
    repl = {"score": F.when(hit, F.col("_score")).otherwise(F.col("score")),
            "max_score": F.when(hit, F.col("_max")).otherwise(F.col("max_score")),
            "updated_by": F.when(hit, F.col("_by")).otherwise(F.col("updated_by")),
            "updated_at": F.when(hit, ts).otherwise(F.col("updated_at"))}
    updated = j.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in marks.columns])
    ins = (judged.where(F.col("outcome") == "inserted")
           .select("student_id", "subject_id", "term", "score", "max_score",
                   F.col("actor_id").alias("updated_by"), ts.alias("created_at"),
                   ts.alias("updated_at")))
    ins = append_ids(ins, marks, [F.col("student_id"), F.col("subject_id"), F.col("term")])
    return updated.unionByName(ins.select(*marks.columns))


EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def validate_records(raw: DataFrame, rules: list[dict]) -> DataFrame:
    """Clean and check text fields as an intake form does.

    Each rule names a ``field`` and may set: ``required`` (blank fails),
    ``min_length``, ``enum`` (exact values), ``email``, ``uuid``, ``type``
    ('int', 'decimal(p,s)' or 'date', coerced with try_cast; text that does not
    parse fails) and ``positive`` / ``non_negative`` for numbers. Fields are
    trimmed and blank becomes NULL. ``error`` names the first failing field in
    rule order; ``is_valid`` is true when none fails. Other columns pass through.
    """
    out = raw
    error = None
    for rule in rules:
        field = rule["field"]
        text = blank_to_null(F.col(field).cast("string"))
        value = text.try_cast(rule["type"]) if "type" in rule else text
        bad = F.lit(False)
        if rule.get("required"):
            bad = bad | text.isNull()
        if "min_length" in rule:
            bad = bad | (text.isNotNull() & (F.char_length(text) < rule["min_length"]))
        if "enum" in rule:
            bad = bad | (text.isNotNull() & ~text.isin(*rule["enum"]))
        if rule.get("email"):
            bad = bad | (text.isNotNull() & ~text.rlike(EMAIL_PATTERN))
        if rule.get("uuid"):
            bad = bad | (text.isNotNull() & ~text.rlike(UUID_PATTERN))
        if "type" in rule:
            bad = bad | (text.isNotNull() & value.isNull())
        if rule.get("positive"):
            bad = bad | F.coalesce(value <= 0, F.lit(False))
        if rule.get("non_negative"):
            bad = bad | F.coalesce(value < 0, F.lit(False))
        error = F.when(bad, F.lit(field)) if error is None else error.when(bad, F.lit(field))
        out = out.withColumn(field, value)
    error = error if error is not None else F.lit(None).cast("string")
    return out.withColumn("error", error).withColumn("is_valid", F.col("error").isNull())
