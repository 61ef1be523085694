"""Ledger reconciliation, repair and health checks.

Bills can be duplicated per (student, structure), carry zero or NULL amounts,
or be missing for students of a priced class. These operators list each
problem, repair it set-wise, and report readiness. Payments are never
dropped: a removed duplicate bill's payments move to the surviving bill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import total
from ..functions.sequence import append_ids
from ..functions.text import blank_to_null, empty_to_null, trim_ws
from ..sources.schemas import GENDERS, STUDENT_STATUSES
from . import payments
from ..functions.times import instant

PAIR = ["student_id", "fee_structure_id"]

# Tombstones of deleted students keep their transition row on purpose.
DELETE_TOMBSTONE_REASON = "Record deleted - no payment history"


def _newest_first() -> list:
    return [F.col("created_at").desc_nulls_last(), F.col("id").desc()]


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """(student, structure) pairs billed more than once: the bill kept (newest,
    then greatest id) and the ones to remove, newest first."""
    g = (accounts.groupBy(*PAIR)
         .agg(F.count("*").alias("duplicate_count"),
              F.sort_array(F.collect_list(F.struct("created_at", "id")), asc=False).alias("_b"))
         .where(F.col("duplicate_count") > 1))
    return g.select(*PAIR, "duplicate_count",
                    F.element_at("_b", 1)["id"].alias("kept_id"),
                    F.transform(F.slice("_b", 2, F.size("_b")), lambda x: x["id"])
                    .alias("removed_ids"))


def survivor_map(accounts: DataFrame) -> DataFrame:
    """Every bill with the surviving bill of its pair (newest, then greatest id).

    The survivor is an aggregate per pair joined back, so a pair billed a huge
    number of times still costs one partial row per task.
    """
    kept = (accounts.groupBy(*[F.col(c).alias(f"_k_{c}") for c in PAIR])
            .agg(F.max(F.struct("created_at", "id"))["id"].alias("kept_id")))
    cond = [accounts[c].eqNullSafe(kept[f"_k_{c}"]) for c in PAIR]
    return accounts.join(kept, cond, "inner").drop(*[f"_k_{c}" for c in PAIR])


def dedupe_accounts(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Map each bill to its survivor; count accepted payments that move."""
    m = survivor_map(accounts)
    counts = ledger.groupBy(F.col("student_fee_account_id").alias("_bill")) \
        .agg(F.count("*").alias("_n"))
    j = m.join(counts, m["id"] == counts["_bill"], "left")
    kept = F.col("id") == F.col("kept_id")
    return j.select(F.col("id").alias("account_id"), "kept_id", kept.alias("is_kept"),
                    F.when(kept, F.lit(0)).otherwise(F.coalesce(F.col("_n"), F.lit(0)))
                    .cast("bigint").alias("moved_payments"))


def surviving_accounts(accounts: DataFrame) -> DataFrame:
    return survivor_map(accounts).where(F.col("id") == F.col("kept_id")).drop("kept_id")


def merged_accounts(accounts: DataFrame, structures: DataFrame) -> DataFrame:
    """Bills without duplicates.

    A survivor with neither an amount nor a price takes the latest amount billed
    for its pair, so payments accepted on a removed bill stay accepted.
    """
    missing = F.col("expected_amount").isNull() | (F.col("expected_amount") == 0)
    billed = (accounts.where(~missing).groupBy(*[F.col(c).alias(f"_k_{c}") for c in PAIR])
              .agg(F.max(F.struct("created_at", "id", "expected_amount"))["expected_amount"]
                   .alias("_billed")))
    priced = structures.where(F.col("expected_amount") != 0).select(F.col("id").alias("_sid"))
    kept = surviving_accounts(accounts)
    same = [kept[c].eqNullSafe(billed[f"_k_{c}"]) for c in PAIR]
    return (kept.join(billed, same, "left")
            .join(priced, F.col("fee_structure_id") == F.col("_sid"), "left")
            .withColumn("expected_amount",
                        F.when(missing & F.col("_sid").isNull(),
                               F.coalesce("_billed", "expected_amount"))
                        .otherwise(F.col("expected_amount")))
            .select(*accounts.columns))


def repoint_payments(payments: DataFrame, survivors: DataFrame) -> DataFrame:
    """Payments of removed duplicate bills point to the surviving bill.

    ``survivors`` is (account_id, kept_id). Every payment row is kept.
    """
    moved = survivors.where(F.col("account_id") != F.col("kept_id")) \
        .select(F.col("account_id").alias("_old"), "kept_id")
    j = payments.join(moved, payments["student_fee_account_id"] == moved["_old"], "left")
    return j.withColumn("student_fee_account_id",
                        F.coalesce(F.col("kept_id"), F.col("student_fee_account_id"))) \
        .drop("_old", "kept_id")


def repair_zero_amounts(accounts: DataFrame, structures: DataFrame) -> DataFrame:
    """Bills with a zero or NULL amount whose structure exists, with the price to set."""
    s = structures.select(F.col("id").alias("_sid"), F.col("expected_amount").alias("new_amount"))
    z = accounts.where(F.col("expected_amount").isNull() | (F.col("expected_amount") == 0))
    return (z.join(s, z["fee_structure_id"] == s["_sid"], "inner")
            .select("id", "fee_structure_id", F.col("expected_amount").alias("old_amount"),
                    "new_amount"))


def apply_zero_repair(accounts: DataFrame, structures: DataFrame) -> DataFrame:
    fix = repair_zero_amounts(accounts, structures).select(F.col("id").alias("_fid"), "new_amount")
    j = accounts.join(fix, accounts["id"] == fix["_fid"], "left")
    return j.withColumn("expected_amount",
                        F.when(F.col("_fid").isNotNull(), F.col("new_amount"))
                        .otherwise(F.col("expected_amount"))).drop("_fid", "new_amount")


def owed_pairs(students: DataFrame, structures: DataFrame, include_archived: bool = False,
               active_only: bool = True) -> DataFrame:
    """(student, structure, price) for each student with a class and each price
    of that class (unarchived only unless asked)."""
    st = students.where(F.col("class_id").isNotNull())
    if active_only:
        st = st.where(F.col("status") == "active")
    s = structures
    if not include_archived:
        s = s.where(~F.coalesce(F.col("archived"), F.lit(False)))
    s = s.select(F.col("id").alias("fee_structure_id"), F.col("class_id").alias("_cid"),
                 F.col("expected_amount"))
    return (st.select(F.col("id").alias("student_id"), "class_id")
            .join(s, F.col("class_id") == s["_cid"], "inner")
            .select("student_id", "fee_structure_id", "expected_amount"))


def provision_accounts(students: DataFrame, structures: DataFrame, accounts: DataFrame,
                       include_archived: bool = False, active_only: bool = True) -> DataFrame:
    """Missing bills: owed pairs with no bill at all (anti-join on the pair).

    Idempotent: once these bills are appended a rerun returns nothing.
    """
    owed = owed_pairs(students, structures, include_archived, active_only)
    return owed.join(accounts.select(*PAIR), PAIR, "left_anti")


def new_bills(pairs: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Bill rows for (student_id, fee_structure_id, expected_amount) pairs, with new ids."""
    ts = instant(as_of)
    rows = pairs.select(*PAIR, "expected_amount", ts.alias("created_at"), ts.alias("updated_at"))
    withid = append_ids(rows, accounts, [F.col("student_id"), F.col("fee_structure_id")])
    return withid.select("id", *PAIR, "expected_amount", "created_at", "updated_at")


def missing_accounts(students: DataFrame, structures: DataFrame, accounts: DataFrame) -> DataFrame:
    """Active students billed for fewer prices of their current class than it has."""
    st = students.where((F.col("status") == "active") & F.col("class_id").isNotNull()) \
        .select(F.col("id").alias("student_id"), "class_id")
    expected = structures.groupBy(F.col("class_id").alias("_cid")).agg(
        F.count("*").alias("expected_accounts"))
    s = structures.select(F.col("id").alias("fee_structure_id"), F.col("class_id").alias("_scid"))
    held = (accounts.select(*PAIR).distinct()
            .join(s, "fee_structure_id", "inner")
            .join(st, "student_id", "inner")
            .where(F.col("_scid") == F.col("class_id"))
            .groupBy("student_id").agg(F.count("*").alias("actual_accounts")))
    out = (st.join(expected, st["class_id"] == expected["_cid"], "inner")
           .join(held, "student_id", "left")
           .withColumn("actual_accounts", F.coalesce(F.col("actual_accounts"), F.lit(0)))
           .where(F.col("actual_accounts") < F.col("expected_accounts")))
    return out.select("student_id", "class_id", F.col("expected_accounts").cast("bigint"),
                      F.col("actual_accounts").cast("bigint"),
                      (F.col("expected_accounts") - F.col("actual_accounts")).cast("bigint")
                      .alias("missing_count"))


def structure_coverage(structures: DataFrame, students: DataFrame,
                       accounts: DataFrame) -> DataFrame:
    """Per price: active students of its class, those holding a bill for it, and the gap."""
    st = students.where((F.col("status") == "active") & F.col("class_id").isNotNull()) \
        .select(F.col("id").alias("student_id"), "class_id")
    active = st.groupBy(F.col("class_id").alias("_cid")).agg(F.count("*").alias("active_students"))
    s = structures.select(F.col("id").alias("fee_structure_id"), F.col("class_id").alias("_scid"))
    holders = (accounts.select(*PAIR).distinct()
               .join(s, "fee_structure_id", "inner")
               .join(st, "student_id", "inner")
               .where(F.col("_scid") == F.col("class_id"))
               .groupBy(F.col("fee_structure_id").alias("_sid"))
               .agg(F.count("*").alias("students_with_account")))
    out = (structures.join(active, structures["class_id"] == active["_cid"], "left")
           .join(holders, structures["id"] == holders["_sid"], "left"))
    a = F.coalesce(F.col("active_students"), F.lit(0)).cast("bigint")
    h = F.coalesce(F.col("students_with_account"), F.lit(0)).cast("bigint")
    return out.select(F.col("id").alias("fee_structure_id"), "class_id", "academic_year", "term",
                      a.alias("active_students"), h.alias("students_with_account"),
                      (a - h).alias("missing"))


def structure_activity(structures: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per price: distinct bills and distinct accepted payments on them."""
    pay = ledger.groupBy(F.col("student_fee_account_id").alias("_bill")) \
        .agg(F.count_distinct("id").alias("_n"))
    per = (accounts.select("id", "fee_structure_id").dropDuplicates(["id"])
           .join(pay, F.col("id") == pay["_bill"], "left")
           .groupBy(F.col("fee_structure_id").alias("_sid"))
           .agg(F.count("*").alias("account_count"), F.sum("_n").alias("payment_count")))
    out = structures.join(per, structures["id"] == per["_sid"], "left")
    return out.select(F.col("id").alias("fee_structure_id"), "academic_year", "term",
                      F.coalesce(F.col("account_count"), F.lit(0)).cast("bigint")
                      .alias("account_count"),
                      F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint")
                      .alias("payment_count"))


def account_health(accounts: DataFrame) -> DataFrame:
    """One row summarising bill amounts. The mean of positive amounts is
    rounded half up to the cent from the exact sum (integer arithmetic)."""
    amt = F.col("expected_amount")
    pos = amt > 0
    agg = accounts.agg(
        F.count("*").alias("total_accounts"),
        F.count_if(amt == 0).alias("zero_amounts"),
        F.count_if(amt.isNull()).alias("null_amounts"),
        F.count_if(pos).alias("positive_amounts"),
        F.min(F.when(pos, amt)).alias("min_positive"),
        F.sum(F.when(pos, amt)).alias("_sum_positive"),
        F.max(amt).alias("max_amount"))
    cents = "CAST(_sum_positive * 100 AS DECIMAL(38,0))"
    mean = F.expr(f"CAST((({cents} * 2 + positive_amounts) div (positive_amounts * 2))"
                  " AS DECIMAL(20,0)) * 0.01")
    return agg.select("total_accounts", "zero_amounts", "null_amounts", "positive_amounts",
                      "min_positive",
                      F.when(F.col("positive_amounts") > 0, mean).cast("decimal(14,2)")
                      .alias("avg_positive"),
                      "max_amount")


def payment_integrity(accounts: DataFrame, totals: DataFrame) -> DataFrame:
    """Per bill, whether or not its price exists: accepted paid, balance, count."""
    j = accounts.join(totals, accounts["id"] == totals["account_id"], "left")
    paid = F.coalesce(F.col("paid_sum"), F.lit(0)).cast("decimal(18,2)")
    return j.select("id", "student_id", "expected_amount", paid.alias("total_paid"),
                    total(F.coalesce(F.col("expected_amount"), F.lit(0)) - paid).alias("balance"),
                    F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint")
                    .alias("payment_count"))


READINESS_CHECKS = (
    (1, "DUPLICATE ACCOUNTS", "✓ NO DUPLICATES", "❌ DUPLICATES FOUND"),
    (2, "ZERO EXPECTED_AMOUNT", "✓ NO ZERO AMOUNTS", "❌ ZERO AMOUNTS EXIST"),
    (3, "MISSING FEE ACCOUNTS", "✓ ALL STUDENTS COVERED", "❌ MISSING ACCOUNTS FOR STUDENTS"),
    (4, "FEE STRUCTURE COVERAGE", "✓ ALL STRUCTURES COVERED", "❌ UNUSED FEE STRUCTURES"),
    (5, "PAYMENT INTEGRITY", "✓ ALL BALANCES VALID", "⚠️ OVERPAYMENTS EXIST"),
)


def readiness_report(accounts: DataFrame, structures: DataFrame, students: DataFrame,
                     totals: DataFrame) -> DataFrame:
    """Five health checks, each with the rows examined, the problems and a verdict.

    The counts come from three one-row aggregates (bills, students, prices)
    added up through a union, then spread into five rows.
    """
    paid = totals.select("account_id", "paid_sum")
    bills = accounts.join(paid, accounts["id"] == paid["account_id"], "left").withColumn(
        "balance", F.coalesce("expected_amount", F.lit(0)) - F.coalesce("paid_sum", F.lit(0)))
    b = bills.agg(
        F.count("*").alias("n_bills"),
        F.count_distinct(F.struct(*PAIR)).alias("n_pairs"),
        F.count_if(F.col("expected_amount") <= 0).alias("n_zero"),
        F.count_if(F.col("balance") < 0).alias("n_over"))
    miss = missing_accounts(students, structures, accounts).agg(F.count("*").alias("n_missing"))
    active = students.where((F.col("status") == "active") & F.col("class_id").isNotNull()) \
        .agg(F.count("*").alias("n_active"))
    unused = structures.join(accounts.select(F.col("fee_structure_id").alias("id")), "id",
                             "left_anti").agg(F.count("*").alias("n_unused"))
    n_struct = structures.agg(F.count("*").alias("n_structures"))
    parts = b
    for part in (miss, active, unused, n_struct):
        parts = parts.unionByName(part, allowMissingColumns=True)
    cols = ["n_bills", "n_pairs", "n_zero", "n_over", "n_missing", "n_active", "n_unused",
            "n_structures"]
    row = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    checked = [F.col("n_bills"), F.col("n_bills"), F.col("n_active"), F.col("n_structures"),
               F.col("n_bills")]
    problems = [F.col("n_bills") - F.col("n_pairs"), F.col("n_zero"), F.col("n_missing"),
                F.col("n_unused"), F.col("n_over")]
    items = [F.struct(F.lit(no).alias("check_no"), F.lit(name).alias("check_name"),
                      chk.alias("checked_count"), prob.alias("problem_count"),
                      F.when(prob == 0, F.lit(ok)).otherwise(F.lit(bad)).alias("status"))
             for (no, name, ok, bad), chk, prob in zip(READINESS_CHECKS, checked, problems)]
    return row.select(F.explode(F.array(*items)).alias("c")).select(
        F.col("c.check_no").cast("int").alias("check_no"), "c.check_name",
        F.col("c.checked_count").cast("bigint").alias("checked_count"),
        F.col("c.problem_count").cast("bigint").alias("problem_count"), "c.status")


def students_without_accounts(students: DataFrame, structures: DataFrame,
                              accounts: DataFrame) -> DataFrame:
    """Active students of a priced class with no bill at all."""
    per_class = structures.groupBy(F.col("class_id").alias("_cid")).agg(
        F.count("*").alias("structure_count"))
    st = students.where((F.col("status") == "active") & F.col("class_id").isNotNull())
    return (st.join(per_class, st["class_id"] == per_class["_cid"], "inner")
            .join(accounts.select(F.col("student_id").alias("id")), "id", "left_anti")
            .select(F.col("id").alias("student_id"), "full_name", "class_id",
                    F.col("structure_count").cast("bigint"),
                    F.lit(0).cast("bigint").alias("account_count")))


def duplicate_receipts(payments: DataFrame) -> DataFrame:
    """Trimmed receipts held by more than one distinct payment id.

    Replays (same id) count once. Ids are listed by created_at, then id.
    """
    subs = payments.select("id", trim_ws("receipt_number").alias("receipt"), "amount",
                           "created_at").dropDuplicates(["id"])
    g = (subs.groupBy("receipt")
         .agg(F.count("*").alias("id_count"),
              F.sort_array(F.collect_list(F.struct("created_at", "id"))).alias("_ids"),
              F.sum("amount").alias("_amt"))
         .where(F.col("id_count") > 1))
    return g.select("receipt", F.col("id_count").cast("bigint"),
                    F.element_at("_ids", 1)["id"].alias("first_id"),
                    F.transform("_ids", lambda x: x["id"]).alias("payment_ids"),
                    total(F.col("_amt")).alias("total_amount"))


def transition_validity(transitions: DataFrame) -> DataFrame:
    """Allowed status changes: active to transferred, inactive or graduated;
    transferred to inactive or graduated; inactive to active; NULL to active."""
    old, new = F.col("old_status"), F.col("new_status")
    valid = ((old == "active") & new.isin("transferred", "inactive", "graduated")) \
        | ((old == "transferred") & new.isin("inactive", "graduated")) \
        | ((old == "inactive") & (new == "active")) \
        | (old.isNull() & (new == "active"))
    valid = F.coalesce(valid, F.lit(False))
    return transitions.select("id", "student_id", "old_status", "new_status",
                              valid.alias("is_valid"),
                              (old.isNull() | valid).alias("is_valid_legacy"))


def validate_students(students: DataFrame) -> DataFrame:
    """Clean student records as the intake form does and report the first failing field."""
    cleaned = students.select(
        "id", trim_ws("full_name").alias("full_name"), empty_to_null("gender").alias("gender"),
        "status", *[blank_to_null(c).alias(c) for c in
                    ("parent_name", "parent_phone", "alt_phone", "home_address", "notes")])
    error = (F.when(F.coalesce(F.char_length("full_name"), F.lit(0)) < 2, F.lit("full_name"))
             .when(F.col("gender").isNotNull() & ~F.col("gender").isin(*GENDERS), F.lit("gender"))
             .when(~F.coalesce(F.col("status").isin(*STUDENT_STATUSES), F.lit(False)),
                   F.lit("status")))
    return cleaned.withColumn("error", error).withColumn("is_valid", F.col("error").isNull())


def _flagged(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One pass over ``df``: the names of the rules each row breaks, exploded."""
    names = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule))
                                      for rule, cond in rules]))
    return df.select(F.lit(table).alias("table_name"), F.explode(names).alias("rule"),
                     F.col("id").alias("row_id"))


def constraint_violations(students: DataFrame, classes: DataFrame, accounts: DataFrame,
                          payments: DataFrame, marks: DataFrame,
                          transitions: DataFrame) -> DataFrame:
    """Every row breaking a key, reference, enum or value rule, once per rule.

    Each table is read once for its row rules: references become left joins
    to the parent's ids, uniqueness a partially aggregated count per key joined
    back, and every rule a flag. No window or list gathers one key's rows.
    """
    class_ids = classes.select(F.col("id").alias("_class"), F.lit(True).alias("_has_class"))
    student_ids = students.select(F.col("id").alias("_student"), F.lit(True).alias("_has_student"))
    account_ids = accounts.select(F.col("id").alias("_acct"), F.lit(True).alias("_has_acct"))

    st = students.join(class_ids, students["class_id"] == class_ids["_class"], "left")
    st_rules = [("enum_status", ~F.coalesce(F.col("status").isin(*STUDENT_STATUSES), F.lit(False))),
                ("fk_class", F.col("class_id").isNotNull() & F.col("_has_class").isNull())]

    pair_rows = accounts.groupBy(*[F.col(c).alias(f"_p_{c}") for c in PAIR]) \
        .agg(F.count("*").alias("_pair_rows"))
    ac = (accounts.join(student_ids, accounts["student_id"] == student_ids["_student"], "left")
          .join(pair_rows, [accounts[c].eqNullSafe(pair_rows[f"_p_{c}"]) for c in PAIR], "left"))
    ac_rules = [("fk_student", F.col("_has_student").isNull()),
                ("not_null_amount", F.col("expected_amount").isNull()),
                ("check_amount", F.col("expected_amount") < 0),
                ("unique_pair", F.col("_pair_rows") > 1)]

    copies = payments.groupBy(F.col("id").alias("_cid")).agg(F.count("*").alias("_copies"))
    pa = (payments.dropDuplicates(["id"])
          .join(copies, F.col("id") == copies["_cid"], "inner")
          .join(account_ids, F.col("student_fee_account_id") == account_ids["_acct"], "left"))
    pa_rules = [("fk_account", F.col("_has_acct").isNull()),
                ("check_amount", F.col("amount") <= 0),
                ("not_null_payment_date", F.col("payment_date").isNull()),
                ("unique_id", F.col("_copies") > 1)]
    ids = payments.select("id", trim_ws("receipt_number").alias("_receipt")).dropDuplicates(["id"])
    shared = (ids.groupBy(F.col("_receipt").alias("_shared")).agg(F.count("*").alias("_holders"))
              .where(F.col("_holders") > 1))
    receipts = ids.join(shared, ids["_receipt"] == shared["_shared"], "inner").select(
        F.lit("fee_payments").alias("table_name"), F.lit("unique_receipt").alias("rule"),
        F.col("id").alias("row_id"))

    mk = marks.join(student_ids, marks["student_id"] == student_ids["_student"], "left")
    mk_rules = [("fk_student", F.col("_has_student").isNull()),
                ("check_score", F.col("score") < 0),
                ("check_max", F.col("max_score") <= 0)]

    tombstone = F.coalesce(F.col("transition_reason") == DELETE_TOMBSTONE_REASON, F.lit(False))
    tr = transitions.join(student_ids, transitions["student_id"] == student_ids["_student"], "left")
    tr_rules = [("fk_student", F.col("_has_student").isNull() & ~tombstone)]

    out = (_flagged(st, "students", st_rules)
           .unionByName(_flagged(ac, "fee_accounts", ac_rules))
           .unionByName(_flagged(pa, "fee_payments", pa_rules))
           .unionByName(receipts)
           .unionByName(_flagged(mk, "marks", mk_rules))
           .unionByName(_flagged(tr, "student_transitions", tr_rules)))
    return out.distinct()


def ledger_repair(accounts: DataFrame, structures: DataFrame, students: DataFrame) -> DataFrame:
    """The repaired bill table, one row per (student, structure).

    Survivor per pair (newest, then greatest id) is 'kept'; survivors with a
    zero or NULL amount take the price ('repaired'); every active student
    with a class gets each missing price of the class, archived included
    ('created', with a new id).
    """
    s = structures.select(F.col("id").alias("_sid"), F.col("expected_amount").alias("_price"))
    live = accounts.join(s, accounts["fee_structure_id"] == s["_sid"], "inner")
    kept = surviving_accounts(live)
    zero = F.col("expected_amount").isNull() | (F.col("expected_amount") == 0)
    repaired = kept.select(
        *PAIR, "id",
        F.when(zero, F.col("_price")).otherwise(F.col("expected_amount")).alias("expected_amount"),
        F.when(zero, F.lit("repaired")).otherwise(F.lit("kept")).alias("origin"))
    owed = provision_accounts(students, structures, kept.select("id", *PAIR),
                              include_archived=True)
    created = append_ids(owed, accounts, [F.col("student_id"), F.col("fee_structure_id")])
    return repaired.unionByName(created.select(*PAIR, "id", "expected_amount",
                                               F.lit("created").alias("origin")))


def bills_after_repair(repaired: DataFrame, survivors: DataFrame, as_of: str) -> DataFrame:
    """The bill table to store after ``ledger_repair`` returned ``repaired``.

    ``survivors`` are the stored bills without duplicates. They keep their creation
    time, and only repaired ones are stamped as updated. Bills whose price is gone
    stay as they are, since payments may point to them.
    """
    now = instant(as_of)
    columns = ["id", *PAIR, "expected_amount", "created_at", "updated_at"]
    changed = (repaired.where(F.col("origin") == "repaired")
               .select(F.col("id").alias("_bill"), F.col("expected_amount").alias("_amount")))
    is_changed = F.col("_bill").isNotNull()
    stored = (survivors.join(changed, survivors["id"] == changed["_bill"], "left")
              .withColumn("expected_amount", F.when(is_changed, F.col("_amount"))
                          .otherwise(F.col("expected_amount")))
              .withColumn("updated_at", F.when(is_changed, now).otherwise(F.col("updated_at"))))
    created = (repaired.where(F.col("origin") == "created")
               .withColumn("created_at", now).withColumn("updated_at", now))
    return stored.select(*columns).unionByName(created.select(*columns))


# Cross-check SQL (DuckDB dialect).
DUPLICATE_ACCOUNTS_SQL = """
SELECT student_id, fee_structure_id, count(*) AS duplicate_count,
       list(id ORDER BY created_at DESC, id DESC)[1] AS kept_id,
       list(id ORDER BY created_at DESC, id DESC)[2:] AS removed_ids
FROM fee_accounts GROUP BY student_id, fee_structure_id HAVING count(*) > 1
"""

DEDUPE_ACCOUNTS_SQL = payments.JUDGED_PAYMENTS_CTE + """,
k AS (
  SELECT a.id AS account_id,
         first_value(a.id) OVER (PARTITION BY a.student_id, a.fee_structure_id
                                 ORDER BY a.created_at DESC, a.id DESC) AS kept_id
  FROM fee_accounts a
)
SELECT k.account_id, k.kept_id, k.account_id = k.kept_id AS is_kept,
       CASE WHEN k.account_id = k.kept_id THEN 0
            ELSE (SELECT count(*) FROM accepted p WHERE p.student_fee_account_id = k.account_id)
       END AS moved_payments
FROM k
"""

REPAIR_ZERO_AMOUNTS_SQL = """
SELECT a.id, a.fee_structure_id, a.expected_amount AS old_amount, fs.expected_amount AS new_amount
FROM fee_accounts a JOIN fee_structures fs ON fs.id = a.fee_structure_id
WHERE a.expected_amount IS NULL OR a.expected_amount = 0
"""

PROVISION_ACCOUNTS_SQL = """
SELECT s.id AS student_id, fs.id AS fee_structure_id, fs.expected_amount
FROM students s JOIN fee_structures fs ON fs.class_id = s.class_id
WHERE s.status = 'active' AND NOT coalesce(fs.archived, false)
  AND NOT EXISTS (SELECT 1 FROM fee_accounts a
                  WHERE a.student_id = s.id AND a.fee_structure_id = fs.id)
"""

MISSING_ACCOUNTS_SQL = """
WITH m AS (
  SELECT s.id AS student_id, s.class_id,
         (SELECT count(*) FROM fee_structures fs WHERE fs.class_id = s.class_id)
           AS expected_accounts,
         (SELECT count(DISTINCT a.fee_structure_id) FROM fee_accounts a
            JOIN fee_structures fs ON fs.id = a.fee_structure_id
          WHERE a.student_id = s.id AND fs.class_id = s.class_id) AS actual_accounts
  FROM students s WHERE s.status = 'active' AND s.class_id IS NOT NULL
)
SELECT student_id, class_id, expected_accounts, actual_accounts,
       expected_accounts - actual_accounts AS missing_count
FROM m WHERE actual_accounts < expected_accounts
"""

STRUCTURE_COVERAGE_SQL = """
WITH c AS (
  SELECT fs.id AS fee_structure_id, fs.class_id, fs.academic_year, fs.term,
         (SELECT count(*) FROM students s WHERE s.status = 'active' AND s.class_id = fs.class_id)
           AS active_students,
         (SELECT count(*) FROM students s WHERE s.status = 'active' AND s.class_id = fs.class_id
            AND EXISTS (SELECT 1 FROM fee_accounts a
                        WHERE a.student_id = s.id AND a.fee_structure_id = fs.id))
           AS students_with_account
  FROM fee_structures fs
)
SELECT *, active_students - students_with_account AS missing FROM c
"""

STRUCTURE_ACTIVITY_SQL = payments.JUDGED_PAYMENTS_CTE + """
SELECT fs.id AS fee_structure_id, fs.academic_year, fs.term,
       count(DISTINCT a.id) AS account_count, count(DISTINCT p.id) AS payment_count
FROM fee_structures fs
LEFT JOIN fee_accounts a ON a.fee_structure_id = fs.id
LEFT JOIN accepted p ON p.student_fee_account_id = a.id
GROUP BY fs.id, fs.academic_year, fs.term
"""

ACCOUNT_HEALTH_SQL = """
SELECT count(*) AS total_accounts,
       count(*) FILTER (WHERE expected_amount = 0) AS zero_amounts,
       count(*) FILTER (WHERE expected_amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE expected_amount > 0) AS positive_amounts,
       min(expected_amount) FILTER (WHERE expected_amount > 0) AS min_positive,
       CAST(CAST((CAST(sum(expected_amount) FILTER (WHERE expected_amount > 0) * 100 AS HUGEINT) * 2
                  + count(*) FILTER (WHERE expected_amount > 0))
                 // (2 * count(*) FILTER (WHERE expected_amount > 0)) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(14,2)) AS avg_positive,
       max(expected_amount) AS max_amount
FROM fee_accounts
"""

PAYMENT_INTEGRITY_SQL = payments.JUDGED_PAYMENTS_CTE + """
SELECT a.id, a.student_id, a.expected_amount,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS total_paid,
       CAST(coalesce(a.expected_amount, 0) - coalesce(sum(p.amount), 0) AS DECIMAL(18,2))
         AS balance,
       count(p.id) AS payment_count
FROM fee_accounts a LEFT JOIN accepted p ON p.student_fee_account_id = a.id
GROUP BY a.id, a.student_id, a.expected_amount
"""

READINESS_REPORT_SQL = payments.JUDGED_PAYMENTS_CTE + """,
pi AS (
  SELECT a.id, coalesce(a.expected_amount, 0) - coalesce(sum(p.amount), 0) AS balance
  FROM fee_accounts a LEFT JOIN accepted p ON p.student_fee_account_id = a.id
  GROUP BY a.id, a.expected_amount
),
miss AS (""" + MISSING_ACCOUNTS_SQL + """)
SELECT 1 AS check_no, 'DUPLICATE ACCOUNTS' AS check_name,
       (SELECT count(*) FROM fee_accounts) AS checked_count,
       (SELECT count(*) FROM fee_accounts)
         - (SELECT count(*) FROM (SELECT DISTINCT student_id, fee_structure_id FROM fee_accounts))
         AS problem_count
UNION ALL SELECT 2, 'ZERO EXPECTED_AMOUNT', (SELECT count(*) FROM fee_accounts),
       (SELECT count(*) FROM fee_accounts WHERE expected_amount <= 0)
UNION ALL SELECT 3, 'MISSING FEE ACCOUNTS',
       (SELECT count(*) FROM students WHERE status = 'active' AND class_id IS NOT NULL),
       (SELECT count(*) FROM miss)
UNION ALL SELECT 4, 'FEE STRUCTURE COVERAGE', (SELECT count(*) FROM fee_structures),
       (SELECT count(*) FROM fee_structures fs
         WHERE NOT EXISTS (SELECT 1 FROM fee_accounts a WHERE a.fee_structure_id = fs.id))
UNION ALL SELECT 5, 'PAYMENT INTEGRITY', (SELECT count(*) FROM fee_accounts),
       (SELECT count(*) FROM pi WHERE balance < 0)
"""
READINESS_REPORT_SQL = "SELECT CAST(check_no AS INTEGER) AS check_no, check_name, " \
    "checked_count, problem_count, CASE check_no " + " ".join(
        f"WHEN {no} THEN CASE WHEN problem_count = 0 THEN '{ok}' ELSE '{bad}' END"
        for no, _, ok, bad in READINESS_CHECKS) + " END AS status FROM (" + \
    READINESS_REPORT_SQL + ") r"

STUDENTS_WITHOUT_ACCOUNTS_SQL = """
SELECT s.id AS student_id, s.full_name, s.class_id,
       (SELECT count(*) FROM fee_structures fs WHERE fs.class_id = s.class_id) AS structure_count,
       CAST(0 AS BIGINT) AS account_count
FROM students s
WHERE s.status = 'active'
  AND EXISTS (SELECT 1 FROM fee_structures fs WHERE fs.class_id = s.class_id)
  AND NOT EXISTS (SELECT 1 FROM fee_accounts a WHERE a.student_id = s.id)
"""

_TRIM = r"regexp_replace({c}, '^[\s\p{{Z}}\x{{FEFF}}]+|[\s\p{{Z}}\x{{FEFF}}]+$', '', 'g')"

DUPLICATE_RECEIPTS_SQL = """
WITH subs AS (
  SELECT DISTINCT ON (id) id, """ + _TRIM.format(c="receipt_number") + """ AS receipt,
         amount, created_at
  FROM fee_payments
)
SELECT receipt, count(*) AS id_count, list(id ORDER BY created_at, id)[1] AS first_id,
       list(id ORDER BY created_at, id) AS payment_ids,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount
FROM subs GROUP BY receipt HAVING count(*) > 1
"""

TRANSITION_VALIDITY_SQL = """
SELECT id, student_id, old_status, new_status,
       coalesce((old_status, new_status) IN (('active', 'transferred'), ('active', 'inactive'),
                 ('active', 'graduated'), ('transferred', 'inactive'),
                 ('transferred', 'graduated'), ('inactive', 'active'))
                OR (old_status IS NULL AND new_status = 'active'), false) AS is_valid,
       old_status IS NULL
         OR coalesce((old_status, new_status) IN (('active', 'transferred'), ('active', 'inactive'),
                 ('active', 'graduated'), ('transferred', 'inactive'),
                 ('transferred', 'graduated'), ('inactive', 'active')), false) AS is_valid_legacy
FROM student_transitions
"""

VALIDATE_STUDENTS_SQL = """
WITH c AS (
  SELECT id, """ + _TRIM.format(c="full_name") + """ AS full_name, nullif(gender, '') AS gender,
         status,
         nullif(""" + _TRIM.format(c="parent_name") + """, '') AS parent_name,
         nullif(""" + _TRIM.format(c="parent_phone") + """, '') AS parent_phone,
         nullif(""" + _TRIM.format(c="alt_phone") + """, '') AS alt_phone,
         nullif(""" + _TRIM.format(c="home_address") + """, '') AS home_address,
         nullif(""" + _TRIM.format(c="notes") + """, '') AS notes
  FROM students
)
SELECT *, CASE WHEN coalesce(length(full_name), 0) < 2 THEN 'full_name'
               WHEN gender IS NOT NULL AND gender NOT IN ('male', 'female', 'other') THEN 'gender'
               WHEN status IS NULL OR status NOT IN ('active', 'transferred', 'graduated',
                                                     'inactive') THEN 'status' END AS error,
       CASE WHEN coalesce(length(full_name), 0) < 2 THEN false
            WHEN gender IS NOT NULL AND gender NOT IN ('male', 'female', 'other') THEN false
            WHEN status IS NULL OR status NOT IN ('active', 'transferred', 'graduated',
                                                  'inactive') THEN false
            ELSE true END AS is_valid
FROM c
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH receipts AS (
  SELECT DISTINCT id, """ + _TRIM.format(c="receipt_number") + """ AS receipt FROM fee_payments
)
SELECT DISTINCT * FROM (
  SELECT 'students' AS table_name, 'enum_status' AS rule, id AS row_id FROM students
   WHERE status IS NULL OR status NOT IN ('active', 'transferred', 'graduated', 'inactive')
  UNION ALL SELECT 'students', 'fk_class', id FROM students s
   WHERE class_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM classes c WHERE c.id = s.class_id)
  UNION ALL SELECT 'fee_accounts', 'fk_student', id FROM fee_accounts a
   WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.id = a.student_id)
  UNION ALL SELECT 'fee_accounts', 'not_null_amount', id FROM fee_accounts
   WHERE expected_amount IS NULL
  UNION ALL SELECT 'fee_accounts', 'check_amount', id FROM fee_accounts WHERE expected_amount < 0
  UNION ALL SELECT 'fee_accounts', 'unique_pair', id FROM fee_accounts a
   WHERE (SELECT count(*) FROM fee_accounts b WHERE b.student_id = a.student_id
            AND b.fee_structure_id = a.fee_structure_id) > 1
  UNION ALL SELECT 'fee_payments', 'fk_account', id FROM fee_payments p
   WHERE NOT EXISTS (SELECT 1 FROM fee_accounts a WHERE a.id = p.student_fee_account_id)
  UNION ALL SELECT 'fee_payments', 'check_amount', id FROM fee_payments WHERE amount <= 0
  UNION ALL SELECT 'fee_payments', 'not_null_payment_date', id FROM fee_payments
   WHERE payment_date IS NULL
  UNION ALL SELECT 'fee_payments', 'unique_id', id FROM fee_payments GROUP BY id
   HAVING count(*) > 1
  UNION ALL SELECT 'fee_payments', 'unique_receipt', r.id FROM receipts r
   WHERE (SELECT count(*) FROM receipts q WHERE q.receipt = r.receipt) > 1
  UNION ALL SELECT 'marks', 'fk_student', id FROM marks m
   WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.id = m.student_id)
  UNION ALL SELECT 'marks', 'check_score', id FROM marks WHERE score < 0
  UNION ALL SELECT 'marks', 'check_max', id FROM marks WHERE max_score <= 0
  UNION ALL SELECT 'student_transitions', 'fk_student', id FROM student_transitions t
   WHERE coalesce(transition_reason <> 'Record deleted - no payment history', true)
     AND NOT EXISTS (SELECT 1 FROM students s WHERE s.id = t.student_id)
)
"""

LEDGER_REPAIR_SQL = """
WITH live AS (
  SELECT a.*, fs.expected_amount AS price,
         row_number() OVER (PARTITION BY a.student_id, a.fee_structure_id
                            ORDER BY a.created_at DESC, a.id DESC) AS rn
  FROM fee_accounts a JOIN fee_structures fs ON fs.id = a.fee_structure_id
)
SELECT student_id, fee_structure_id, id,
       CASE WHEN coalesce(expected_amount, 0) = 0 THEN price ELSE expected_amount END
         AS expected_amount,
       CASE WHEN coalesce(expected_amount, 0) = 0 THEN 'repaired' ELSE 'kept' END AS origin
FROM live WHERE rn = 1
UNION ALL
SELECT s.id, fs.id, NULL, fs.expected_amount, 'created'
FROM students s JOIN fee_structures fs ON fs.class_id = s.class_id
WHERE s.status = 'active'
  AND NOT EXISTS (SELECT 1 FROM live WHERE live.student_id = s.id AND live.fee_structure_id = fs.id)
"""
