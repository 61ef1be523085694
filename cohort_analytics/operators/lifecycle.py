"""Student lifecycle: promotion, graduation, transfer, guarded deletion and history.

Each job takes the tables and a table of requests and returns an outcome per
request plus the changed tables. All requests of a run are judged against the
same input snapshot, so a whole-school promotion moves each student once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import get_text, has_key, parse_object
from ..functions.money import total
from ..functions.sequence import append_ids, rank_small
from . import quality
from ..functions.times import instant, utc_text

PROMOTED_REASON = "Promoted to next class"
GRADUATED_REASON = "Promoted to graduated"
ARCHIVE_REASON = "Deletion requested - record archived"
DELETE_REASON = "Record deleted - no payment history"


def class_successor(classes: DataFrame) -> DataFrame:
    """The class at exactly level_order + 1, or NULL (the top, or a gap below a
    missing level). A self-join on level, not ``lead``, which would skip gaps."""
    nxt = classes.select(F.col("level_order").alias("_lvl"), F.col("id").alias("next_class_id"),
                         F.col("name").alias("next_class_name"))
    return (classes.join(nxt, classes["level_order"] + 1 == nxt["_lvl"], "left")
            .select(F.col("id").alias("class_id"), "level_order", "next_class_id",
                    "next_class_name"))


def promote(requests: DataFrame, students: DataFrame, classes: DataFrame) -> DataFrame:
    """Judge promotion batches (batch_id, current_class_id, student_id).

    A batch fails as a whole if its class is unknown, an id repeats, any
    member is unknown, not exactly 'active' or not in the batch's class, or a
    member is also named in another batch. Otherwise members move to the next
    class ('promoted') or, with none, become 'graduated' and keep the class.
    Returns one row per request with old and new class and status.
    """
    st = students.select(F.col("id").alias("_sid"), F.col("status").alias("old_status"),
                         F.col("class_id").alias("old_class_id"))
    known = classes.select(F.col("id").alias("_kc"))
    r = (requests.join(st, requests["student_id"] == st["_sid"], "left")
         .join(known, requests["current_class_id"] == known["_kc"], "left"))
    bad_member = (F.col("_sid").isNull()
                  | ~F.coalesce(F.col("old_status") == "active", F.lit(False))
                  | ~F.coalesce(F.col("old_class_id") == F.col("current_class_id"), F.lit(False))
                  | F.col("_kc").isNull())
    multi = (requests.select("student_id", "batch_id").distinct()
             .groupBy("student_id").agg(F.count("*").alias("_nb"))
             .where(F.col("_nb") > 1).select(F.col("student_id").alias("_multi")))
    r = r.join(multi, r["student_id"] == multi["_multi"], "left")
    bad_member = bad_member | F.col("_multi").isNotNull()
    batches = (r.groupBy(F.col("batch_id").alias("_b"))
               .agg((F.max(bad_member.cast("int")) > 0).alias("_bad_member"),
                    (F.count("*") != F.count_distinct("student_id")).alias("_repeat"),
                    (F.count_distinct("current_class_id") > 1).alias("_mixed")))
    succ = class_successor(classes).select(F.col("class_id").alias("_from"), "next_class_id",
                                           "next_class_name")
    j = (r.join(batches, r["batch_id"] == batches["_b"], "inner")
         .join(succ, F.col("current_class_id") == succ["_from"], "left"))
    failed = F.col("_bad_member") | F.col("_repeat") | F.col("_mixed")
    outcome = (F.when(failed, F.lit("batch_failed"))
               .when(F.col("next_class_id").isNotNull(), F.lit("promoted"))
               .otherwise(F.lit("graduated")))
    return j.select(
        "student_id", "batch_id", outcome.alias("outcome"), "old_status", "old_class_id",
        F.when(outcome == "promoted", F.col("next_class_id")).otherwise(F.col("old_class_id"))
        .alias("new_class_id"),
        F.when(outcome == "promoted", F.lit("active"))
        .when(outcome == "graduated", F.lit("graduated"))
        .otherwise(F.col("old_status")).alias("new_status"),
        "next_class_name")


def apply_moves(students: DataFrame, moves: DataFrame, as_of) -> DataFrame:
    """Students with new class and status for moved ones (promoted or graduated)."""
    m = moves.where(F.col("outcome").isin("promoted", "graduated")).select(
        F.col("student_id").alias("_m"), F.col("new_class_id").alias("_nc"),
        F.col("new_status").alias("_ns"))
    j = students.join(m, students["id"] == m["_m"], "left")
    hit = F.col("_m").isNotNull()
    return j.select(*[
        F.when(hit, F.col("_nc")).otherwise(F.col("class_id")).alias("class_id") if c == "class_id"
        else F.when(hit, F.col("_ns")).otherwise(F.col("status")).alias("status") if c == "status"
        else F.when(hit, instant(as_of)).otherwise(F.col("updated_at"))
        .alias("updated_at") if c == "updated_at"
        else F.col(c)
        for c in students.columns])


def move_transitions(moves: DataFrame, classes: DataFrame, transitions: DataFrame,
                     actor, as_of) -> DataFrame:
    """One transition row per moved student, with both class ids and names."""
    names = classes.select(F.col("id").alias("_cid"), F.col("name").alias("from_class_name"))
    m = moves.where(F.col("outcome").isin("promoted", "graduated"))
    m = m.join(names, m["old_class_id"] == names["_cid"], "left")
    promoted = F.col("outcome") == "promoted"
    data = F.when(promoted, F.to_json(F.struct(
        F.col("old_class_id").alias("from_class_id"), F.col("new_class_id").alias("to_class_id"),
        F.col("from_class_name"), F.col("next_class_name").alias("to_class_name")),
        {"ignoreNullFields": "false"})).otherwise(F.to_json(F.struct(
            F.col("old_class_id").alias("from_class_id"), F.col("from_class_name"),
            F.lit("Graduated").alias("to_class_name")), {"ignoreNullFields": "false"}))
    rows = m.select("student_id", F.lit("active").alias("old_status"),
                    F.col("new_status"),
                    F.when(promoted, F.lit(PROMOTED_REASON)).otherwise(F.lit(GRADUATED_REASON))
                    .alias("transition_reason"),
                    data.alias("transition_data"),
                    F.lit(actor).cast("bigint").alias("created_by"),
                    instant(as_of).alias("created_at"))
    return append_ids(rows, transitions, [F.col("student_id")]).select(*transitions.columns)


def bills_for_moves(moves: DataFrame, students_after: DataFrame, structures: DataFrame,
                    accounts: DataFrame) -> DataFrame:
    """Bills owed by promoted students for their new class's unarchived prices."""
    moved = students_after.join(
        moves.where(F.col("outcome") == "promoted").select(F.col("student_id").alias("id")),
        "id", "left_semi")
    return quality.provision_accounts(moved, structures, accounts)


def transfer(requests: DataFrame, students: DataFrame, student_balances: DataFrame) -> DataFrame:
    """Judge transfer requests (student_id, transfer_to_school, transfer_reason).

    'unknown_student'; 'bad_request' when school or reason is under two
    characters; 'not_active' unless status is exactly 'active'; 'blocked' when
    the net balance is above 0; else 'transferred'.
    """
    st = students.select(F.col("id").alias("_sid"), "status",
                         F.col("class_id").alias("from_class_id"))
    b = student_balances.select(F.col("student_id").alias("_bs"), F.col("balance").alias("_bal"))
    j = (requests.join(st, requests["student_id"] == st["_sid"], "left")
         .join(b, requests["student_id"] == b["_bs"], "left"))
    bal = total(F.coalesce(F.col("_bal"), F.lit(0)))
    text_ok = ((F.char_length(F.trim("transfer_to_school")) >= 2)
               & (F.char_length(F.trim("transfer_reason")) >= 2))
    outcome = (F.when(F.col("_sid").isNull(), F.lit("unknown_student"))
               .when(~F.coalesce(text_ok, F.lit(False)), F.lit("bad_request"))
               .when(~F.coalesce(F.col("status") == "active", F.lit(False)), F.lit("not_active"))
               .when(bal > 0, F.lit("blocked"))
               .otherwise(F.lit("transferred")))
    return j.select("student_id", outcome.alias("outcome"), bal.alias("outstanding_balance"),
                    "from_class_id",
                    F.when(outcome == "transferred", F.lit("transferred"))
                    .otherwise(F.col("status")).alias("new_status"),
                    "transfer_to_school", "transfer_reason")


def apply_transfers(students: DataFrame, outcomes: DataFrame, as_of) -> DataFrame:
    t = outcomes.where(F.col("outcome") == "transferred").select(
        F.col("student_id").alias("_t"), F.col("transfer_to_school").alias("_school"),
        F.col("transfer_reason").alias("_reason"))
    j = students.join(t, students["id"] == t["_t"], "left")
    hit = F.col("_t").isNotNull()
    ts = instant(as_of)
    repl = {
        "status": F.when(hit, F.lit("transferred")).otherwise(F.col("status")),
        "class_id": F.when(hit, F.lit(None).cast("bigint")).otherwise(F.col("class_id")),
        "transferred_to_school": F.when(hit, F.col("_school"))
        .otherwise(F.col("transferred_to_school")),
        "transfer_reason": F.when(hit, F.col("_reason")).otherwise(F.col("transfer_reason")),
        "transfer_date": F.when(hit, ts).otherwise(F.col("transfer_date")),
        "updated_at": F.when(hit, ts).otherwise(F.col("updated_at")),
    }
    return j.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in students.columns])


def transfer_transitions(outcomes: DataFrame, transitions: DataFrame, actor, as_of) -> DataFrame:
    """A transition per transfer, and per blocked attempt with the status unchanged."""
    o = outcomes.where(F.col("outcome").isin("transferred", "blocked"))
    moved = F.col("outcome") == "transferred"
    data = F.when(moved, F.to_json(F.struct(
        F.col("transfer_to_school").alias("school_name"),
        F.col("from_class_id").alias("transferred_from_class")))).otherwise(F.to_json(F.struct(
            F.col("outstanding_balance"), F.col("transfer_to_school").alias("school_name"),
            F.lit(True).alias("requires_payment_before_transfer"))))
    rows = o.select("student_id",
                    F.when(moved, F.lit("active")).otherwise(F.col("new_status"))
                    .alias("old_status"),
                    "new_status", F.col("transfer_reason").alias("transition_reason"),
                    data.alias("transition_data"), F.lit(actor).cast("bigint").alias("created_by"),
                    instant(as_of).alias("created_at"))
    return append_ids(rows, transitions, [F.col("student_id")]).select(*transitions.columns)


def purge(requests: DataFrame, students: DataFrame, accounts: DataFrame, ledger: DataFrame,
          marks: DataFrame) -> DataFrame:
    """Judge deletion requests (student_id, deletion_reason).

    'unknown_student'; 'active_student' when status is exactly 'active';
    'archived' when any bill of the student has an accepted payment (all bills
    are checked); else 'deleted'. deleted_records is 1 for an archive and, for
    a deletion, the student row plus its bill and mark rows.
    """
    st = students.select(F.col("id").alias("_sid"), "status")
    payers = (ledger.select(F.col("student_fee_account_id").alias("id"))
              .join(accounts.select("id", "student_id"), "id", "inner")
              .select(F.col("student_id").alias("_payer")).distinct())
    n_bills = accounts.groupBy(F.col("student_id").alias("_ab")).agg(F.count("*").alias("_nb"))
    n_marks = marks.groupBy(F.col("student_id").alias("_mk")).agg(F.count("*").alias("_nm"))
    j = (requests.join(st, requests["student_id"] == st["_sid"], "left")
         .join(payers, requests["student_id"] == payers["_payer"], "left")
         .join(n_bills, requests["student_id"] == n_bills["_ab"], "left")
         .join(n_marks, requests["student_id"] == n_marks["_mk"], "left"))
    outcome = (F.when(F.col("_sid").isNull(), F.lit("unknown_student"))
               .when(F.col("status") == "active", F.lit("active_student"))
               .when(F.col("_payer").isNotNull(), F.lit("archived"))
               .otherwise(F.lit("deleted")))
    removed = 1 + F.coalesce(F.col("_nb"), F.lit(0)) + F.coalesce(F.col("_nm"), F.lit(0))
    return j.select("student_id", outcome.alias("outcome"),
                    F.when(outcome == "archived", F.lit(1))
                    .when(outcome == "deleted", removed).otherwise(F.lit(0))
                    .cast("bigint").alias("deleted_records"),
                    "deletion_reason", F.col("status").alias("old_status"))


def apply_archives(students: DataFrame, outcomes: DataFrame, actor, as_of) -> DataFrame:
    """Archived students keep their row, with deletion stamps and a notes line."""
    a = outcomes.where(F.col("outcome") == "archived").select(
        F.col("student_id").alias("_a"), F.col("deletion_reason").alias("_why"))
    j = students.join(a, students["id"] == a["_a"], "left")
    hit = F.col("_a").isNotNull()
    ts = instant(as_of)
    line = F.concat(F.lit("[DELETED: "), F.col("_why"), F.lit(" at "),
                    F.lit(utc_text(as_of)), F.lit("]"))
    repl = {
        "deletion_requested_at": F.when(hit, ts).otherwise(F.col("deletion_requested_at")),
        "deleted_by": F.when(hit, F.lit(actor).cast("bigint")).otherwise(F.col("deleted_by")),
        "notes": F.when(hit, F.concat_ws("\n", F.col("notes"), line)).otherwise(F.col("notes")),
        "updated_at": F.when(hit, ts).otherwise(F.col("updated_at")),
    }
    return j.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in students.columns])


def purge_transitions(outcomes: DataFrame, students: DataFrame, transitions: DataFrame,
                      actor, as_of) -> DataFrame:
    """One transition per archive (status unchanged) and per deletion (to
    inactive, a tombstone kept after the student row is gone)."""
    o = outcomes.where(F.col("outcome").isin("archived", "deleted"))
    adm = students.select(F.col("id").alias("_sid"), "admission_number")
    o = o.join(adm, o["student_id"] == adm["_sid"], "left")
    archived = F.col("outcome") == "archived"
    data = F.when(archived, F.to_json(F.struct(
        F.col("deletion_reason"), F.lit(True).alias("had_payment_history")))) \
        .otherwise(F.to_json(F.struct(F.col("deletion_reason"),
                                      F.lit(False).alias("had_payment_history"),
                                      F.col("admission_number"))))
    rows = o.select("student_id", "old_status",
                    F.when(archived, F.col("old_status")).otherwise(F.lit("inactive"))
                    .alias("new_status"),
                    F.when(archived, F.lit(ARCHIVE_REASON)).otherwise(F.lit(DELETE_REASON))
                    .alias("transition_reason"),
                    data.alias("transition_data"), F.lit(actor).cast("bigint").alias("created_by"),
                    instant(as_of).alias("created_at"))
    return append_ids(rows, transitions, [F.col("student_id")]).select(*transitions.columns)


def cascade_delete(student_ids: DataFrame, students: DataFrame, accounts: DataFrame,
                   payments: DataFrame, marks: DataFrame,
                   transitions: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete students and everything that depends on them.

    Returns (one row per table with rows_deleted and ids_deleted, the tables
    without the deleted rows). Payments cascade through the deleted bills.
    """
    ids = student_ids.select(F.col("id").alias("student_id")).distinct()
    gone_students = students.join(ids.withColumnRenamed("student_id", "id"), "id", "left_semi")
    gone_bills = accounts.join(ids, "student_id", "left_semi")
    bill_ids = gone_bills.select(F.col("id").alias("student_fee_account_id"))
    gone_payments = payments.join(bill_ids, "student_fee_account_id", "left_semi")
    gone_marks = marks.join(ids, "student_id", "left_semi")
    gone_transitions = transitions.join(ids, "student_id", "left_semi")
    summary = None
    for name, df in (("students", gone_students), ("fee_accounts", gone_bills),
                     ("fee_payments", gone_payments), ("marks", gone_marks),
                     ("student_transitions", gone_transitions)):
        part = df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_deleted"),
                      F.count_distinct("id").alias("ids_deleted"))
        summary = part if summary is None else summary.unionByName(part)
    remaining = {
        "students": students.join(ids.withColumnRenamed("student_id", "id"), "id", "left_anti"),
        "fee_accounts": accounts.join(ids, "student_id", "left_anti"),
        "fee_payments": payments.join(bill_ids, "student_fee_account_id", "left_anti"),
        "marks": marks.join(ids, "student_id", "left_anti"),
        "student_transitions": transitions.join(ids, "student_id", "left_anti"),
    }
    return summary, remaining


def _promotions(transitions: DataFrame) -> DataFrame:
    """Transitions whose JSON object holds both from_class_id and to_class_name
    (a key holding null counts as present)."""
    t = transitions.withColumn("_j", parse_object("transition_data"))
    t = t.where(has_key(F.col("_j"), "from_class_id") & has_key(F.col("_j"), "to_class_name"))
    return t.select("id", "student_id", "created_at",
                    get_text(F.col("_j"), "from_class_name").alias("from_class_name"),
                    get_text(F.col("_j"), "to_class_name").alias("to_class_name"),
                    F.col("created_by").alias("actor_id"),
                    F.col("transition_reason").alias("status"),
                    get_text(F.col("_j"), "status").alias("status_legacy"), "new_status")


def promotion_history(transitions: DataFrame) -> DataFrame:
    """Promotions and graduations as they were recorded."""
    return _promotions(transitions).drop("new_status")


def promotion_log(transitions: DataFrame, students: DataFrame, profiles: DataFrame) -> DataFrame:
    """Promotions of known students with student name, actor name and new status."""
    history = _promotions(transitions)
    st = students.select(F.col("id").alias("_sid"), F.col("full_name").alias("student_name"))
    p = profiles.select(F.col("id").alias("_pid"), F.col("full_name").alias("actor_name"))
    return (history.join(st, history["student_id"] == st["_sid"], "inner")
            .join(p, history["actor_id"] == p["_pid"], "left")
            .select("id", "student_id", "student_name", "from_class_name", "to_class_name",
                    "actor_name", "new_status", "created_at"))


def recent_promotions(log: DataFrame, k: int = 10) -> DataFrame:
    """The k newest promotion log entries (created_at, ties by greater id)."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    return (rank_small(log.orderBy(*order).limit(k), order, "rank")
            .select("rank", "id", "student_id", "student_name", "to_class_name", "created_at"))


# Cross-check SQL (DuckDB dialect).
CLASS_SUCCESSOR_SQL = """
SELECT c.id AS class_id, c.level_order, n.id AS next_class_id, n.name AS next_class_name
FROM classes c LEFT JOIN classes n ON n.level_order = c.level_order + 1
"""

PROMOTION_HISTORY_SQL = """
WITH t AS (
  SELECT *, CASE WHEN json_valid(transition_data) AND json_type(transition_data) = 'OBJECT'
                 THEN CAST(transition_data AS JSON) END AS j
  FROM student_transitions
)
SELECT id, student_id, created_at, json_extract_string(j, '$.from_class_name') AS from_class_name,
       json_extract_string(j, '$.to_class_name') AS to_class_name, created_by AS actor_id,
       transition_reason AS status, json_extract_string(j, '$.status') AS status_legacy
FROM t
WHERE j IS NOT NULL AND json_exists(j, '$.from_class_id') AND json_exists(j, '$.to_class_name')
"""

PROMOTION_LOG_SQL = """
WITH h AS (""" + PROMOTION_HISTORY_SQL + """)
SELECT h.id, h.student_id, s.full_name AS student_name, h.from_class_name, h.to_class_name,
       p.full_name AS actor_name, t.new_status, h.created_at
FROM h JOIN students s ON s.id = h.student_id
LEFT JOIN staff_profiles p ON p.id = h.actor_id
JOIN student_transitions t ON t.id = h.id
"""

RECENT_PROMOTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
       id, student_id, student_name, to_class_name, created_at
FROM (""" + PROMOTION_LOG_SQL + """) l
ORDER BY created_at DESC, id DESC LIMIT 10
"""
