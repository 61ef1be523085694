"""Fee ledger reports: balances per bill, student, price and school.

Every report starts from ``bill_positions``: one row per bill whose price
(structure) exists, with the accepted money paid on it. Payments are always
reduced to one row per bill *before* they meet the bills, so the pooled
bursary bill costs one pre-aggregated row per task instead of a fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import balance_status, currency_text, total, zero_total
from ..functions.sequence import grouped_ordinal, running_total
from ..functions.text import trim_ws
from ..functions.times import utc_date
from . import payments
from ..sources.schemas import MONEY


def bill_positions(accounts: DataFrame, structures: DataFrame, classes: DataFrame,
                   totals: DataFrame) -> DataFrame:
    """One row per bill whose structure exists, with paid, balance and status.

    ``totals`` is ``payments.payment_totals`` over the accepted ledger.
    Columns: id, student_id, fee_structure_id, academic_year, term,
    structure_class_id, class_name, bill_amount (as stored), price,
    expected_amount (NULL read as 0), total_paid, payment_count, balance, status.
    """
    s = structures.select(F.col("id").alias("_sid"), "academic_year", "term",
                          F.col("class_id").alias("structure_class_id"),
                          F.col("expected_amount").alias("price"))
    c = classes.select(F.col("id").alias("_cid"), F.col("name").alias("class_name"))
    b = accounts.select("id", "student_id", "fee_structure_id",
                        F.col("expected_amount").alias("bill_amount"))
    joined = (b.join(s, b["fee_structure_id"] == s["_sid"], "inner")
              .join(c, F.col("structure_class_id") == c["_cid"], "left")
              .join(totals, b["id"] == totals["account_id"], "left"))
    expected = F.coalesce(F.col("bill_amount"), F.lit(0).cast(MONEY))
    paid = F.coalesce(F.col("paid_sum"), F.lit(0)).cast("decimal(18,2)")
    return (joined
            .withColumn("expected_amount", expected)
            .withColumn("total_paid", paid)
            .withColumn("payment_count",
                        F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint"))
            .withColumn("balance", total(F.col("expected_amount") - F.col("total_paid")))
            .withColumn("status", balance_status(F.col("total_paid"), F.col("expected_amount")))
            .select("id", "student_id", "fee_structure_id", "academic_year", "term",
                    "structure_class_id", "class_name", "bill_amount", "price",
                    "expected_amount", "total_paid", "payment_count", "balance", "status"))


def account_balances(positions: DataFrame) -> DataFrame:
    """What is paid and still owed on each bill; an unpaid zero bill is 'Cleared'."""
    return positions.select("id", "student_id", "fee_structure_id", "academic_year", "term",
                            "class_name", "expected_amount", "total_paid", "balance", "status")


def student_balances(positions: DataFrame) -> DataFrame:
    """Per student over all years and terms; credits net against debts."""
    agg = (positions.groupBy("student_id")
           .agg(F.count("*").alias("account_count"),
                total(F.sum("expected_amount")).alias("fee_expected"),
                total(F.sum("total_paid")).alias("total_paid")))
    return (agg.withColumn("balance", total(F.col("fee_expected") - F.col("total_paid")))
            .withColumn("payment_status",
                        balance_status(F.col("total_paid"), F.col("fee_expected"))))


def fee_structure_overview(structures: DataFrame, classes: DataFrame,
                           positions: DataFrame) -> DataFrame:
    """Per price: bills issued, money collected and money outstanding.

    ``total_outstanding`` = bills x price - collected (the bills' own amounts
    are ignored). ``total_outstanding_legacy`` is 0 for a price with no
    accepted payment, as the old report showed.
    """
    per = (positions.groupBy(F.col("fee_structure_id").alias("_sid"))
           .agg(F.count("*").alias("account_count"),
                F.sum("total_paid").alias("_collected"),
                F.max("payment_count").alias("_max_payments")))
    c = classes.select(F.col("id").alias("_cid"), F.col("name").alias("class_name"))
    out = (structures.join(per, structures["id"] == per["_sid"], "left")
           .join(c, structures["class_id"] == c["_cid"], "left"))
    count = F.coalesce(F.col("account_count"), F.lit(0)).cast("bigint")
    collected = F.coalesce(F.col("_collected"), F.lit(0)).cast("decimal(18,2)")
    outstanding = total(count * F.col("expected_amount") - collected)
    return out.select(
        F.col("id").alias("fee_structure_id"), "class_id", "class_name", "academic_year", "term",
        "expected_amount", F.coalesce(F.col("archived"), F.lit(False)).alias("archived"),
        count.alias("account_count"), collected.alias("total_collected"),
        outstanding.alias("total_outstanding"),
        F.when(F.coalesce(F.col("_max_payments"), F.lit(0)) > 0, outstanding)
        .otherwise(zero_total()).alias("total_outstanding_legacy"))


def dashboard_row(positions: DataFrame) -> DataFrame:
    """The one-row school fee summary, zeros when there are no bills.

    The legacy figures repeat the old report: expected counted once per
    accepted payment, and owing *bills* counted instead of students.
    """
    owing = F.col("balance") > 0
    agg = positions.agg(
        F.sum("expected_amount").alias("_expected"),
        F.sum("total_paid").alias("_collected"),
        F.count_distinct(F.when(owing, F.col("student_id"))).alias("students_with_balance"),
        F.sum(F.col("expected_amount") * F.greatest(F.col("payment_count"), F.lit(1)))
        .alias("_expected_legacy"),
        F.count_if(owing).alias("students_with_balance_legacy"))
    expected = F.coalesce(F.col("_expected"), F.lit(0)).cast("decimal(18,2)")
    collected = F.coalesce(F.col("_collected"), F.lit(0)).cast("decimal(18,2)")
    legacy = F.coalesce(F.col("_expected_legacy"), F.lit(0))
    return agg.select(
        expected.alias("total_expected"), collected.alias("total_collected"),
        total(expected - collected).alias("total_outstanding"),
        F.col("students_with_balance").cast("bigint").alias("students_with_balance"),
        total(legacy - collected).alias("total_outstanding_legacy"),
        F.col("students_with_balance_legacy").cast("bigint").alias("students_with_balance_legacy"))


def term_statement(positions: DataFrame) -> DataFrame:
    """Per student, year and term, plus one total row per student (grouping sets)."""
    g = (positions.groupingSets([["student_id", "academic_year", "term"], ["student_id"]],
                                "student_id", "academic_year", "term")
         .agg(F.grouping_id().alias("_gid"),
              total(F.sum("expected_amount")).alias("expected"),
              total(F.sum("total_paid")).alias("collected"),
              total(F.sum("balance")).alias("balance")))
    return g.select("student_id", "academic_year", "term", (F.col("_gid") > 0).alias("is_total"),
                    "expected", "collected", "balance")


def promotion_status(students: DataFrame, classes: DataFrame, positions: DataFrame) -> DataFrame:
    """Active students with a known class, with their fee position over all bills."""
    per = (positions.groupBy(F.col("student_id").alias("_stu"))
           .agg(F.count("*").alias("account_count"),
                F.sum("expected_amount").alias("_exp"),
                F.sum("total_paid").alias("_paid"),
                F.sum(F.col("expected_amount") * F.greatest(F.col("payment_count"), F.lit(1)))
                .alias("_exp_legacy")))
    c = classes.select(F.col("id").alias("_cid"), F.col("name").alias("class_name"), "level_order")
    active = students.where(F.col("status") == "active").select(
        F.col("id").alias("student_id"), "full_name", "class_id")
    out = (active.join(c, active["class_id"] == c["_cid"], "inner")
           .join(per, F.col("student_id") == per["_stu"], "left"))
    exp = F.coalesce(F.col("_exp"), F.lit(0)).cast("decimal(18,2)")
    paid = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(18,2)")
    exp_legacy = F.coalesce(F.col("_exp_legacy"), F.lit(0)).cast("decimal(18,2)")
    return out.select(
        "student_id", "full_name", "class_id", "class_name", "level_order",
        F.coalesce(F.col("account_count"), F.lit(0)).cast("bigint").alias("account_count"),
        exp.alias("total_expected"), paid.alias("total_paid"), total(exp - paid).alias("balance"),
        exp_legacy.alias("total_expected_legacy"), total(exp_legacy - paid).alias("balance_legacy"))


def student_fee_overview(positions: DataFrame) -> DataFrame:
    """Per bill, but a zero or missing bill amount falls back to the price."""
    expected = F.when(F.col("bill_amount") > 0, F.col("bill_amount")) \
        .otherwise(F.coalesce(F.col("price"), F.lit(0).cast(MONEY))).cast(MONEY)
    return (positions.withColumn("expected_amount", expected)
            .withColumn("balance", total(F.col("expected_amount") - F.col("total_paid")))
            .withColumn("status", balance_status(F.col("total_paid"), F.col("expected_amount")))
            .select("id", "student_id", "fee_structure_id", "academic_year", "term",
                    "expected_amount", "total_paid", "balance", "status"))


def collection_by_term(positions: DataFrame) -> DataFrame:
    """Per academic year and term: billed, collected, outstanding and the share collected.

    A payment belongs to the term of its bill. Overpaid bills offset unpaid ones; the share is
    NULL where nothing was billed.
    """
    sums = positions.groupBy("academic_year", "term").agg(
        total(F.sum("expected_amount")).alias("billed"), total(F.sum("total_paid")).alias("collected"))
    share = F.round(F.try_divide(F.col("collected") * 100, F.col("billed")), 1)
    return sums.select("academic_year", "term", "billed", "collected",
                       total(F.col("billed") - F.col("collected")).alias("outstanding"),
                       share.cast("decimal(18,1)").alias("collected_percent"))


def student_payment_history(history: DataFrame) -> DataFrame:
    """Number each student's payments from 1, latest payment date first, ties by greater id.

    One sponsor account can hold a tenth of all payments, so no window gathers a student's rows.
    """
    numbered = grouped_ordinal(history, ["student_id"],
                               [F.col("payment_date").desc_nulls_last(), F.col("id").desc()], "position")
    return numbered.select("student_id", F.col("position").cast("int").alias("position"), "id", "payment_date",
                           "receipt_number", "amount", "payment_method", "academic_year", "term", "class_name")


def fee_payment_history(ledger: DataFrame, accounts: DataFrame, structures: DataFrame,
                        classes: DataFrame) -> DataFrame:
    """Every accepted payment with its student, year, term and the billed class."""
    b = accounts.select(F.col("id").alias("_bill"), "student_id", "fee_structure_id")
    s = structures.select(F.col("id").alias("_sid"), "academic_year", "term",
                          F.col("class_id").alias("_scid"))
    c = classes.select(F.col("id").alias("_cid"), F.col("name").alias("class_name"))
    return (ledger.join(b, ledger["student_fee_account_id"] == b["_bill"], "inner")
            .join(s, F.col("fee_structure_id") == s["_sid"], "inner")
            .join(c, F.col("_scid") == c["_cid"], "left")
            .select("id", "student_fee_account_id", "student_id", "academic_year", "term",
                    "class_name", "amount", "receipt_number", "payment_date", "payment_method",
                    "recorded_by", "created_at"))


def student_fee_document(students: DataFrame, structures: DataFrame,
                         positions: DataFrame) -> DataFrame:
    """Per student: the prices of the current class and the student's bills, as arrays.

    Each array is NULL (not empty) when there is nothing to list.
    """
    by_class = (structures.groupBy(F.col("class_id").alias("_cid"))
                .agg(F.sort_array(F.collect_list(F.struct(
                    "academic_year", "term", "id", "expected_amount"))).alias("_s")))
    by_class = by_class.select("_cid", F.transform("_s", lambda x: F.struct(
        x["id"].alias("fee_structure_id"), x["academic_year"].alias("academic_year"),
        x["term"].alias("term"), x["expected_amount"].alias("expected_amount")))
        .alias("structures"))
    by_student = (positions.groupBy(F.col("student_id").alias("_stu"))
                  .agg(F.sort_array(F.collect_list(F.struct(
                      "academic_year", "term", "id", "fee_structure_id", "expected_amount",
                      "total_paid", "balance"))).alias("_a")))
    by_student = by_student.select("_stu", F.transform("_a", lambda x: F.struct(
        x["id"].alias("account_id"), x["fee_structure_id"].alias("fee_structure_id"),
        x["expected_amount"].alias("expected_amount"), x["total_paid"].alias("total_paid"),
        x["balance"].alias("balance"))).alias("accounts"))
    st = students.select(F.col("id").alias("student_id"), "class_id")
    return (st.join(by_class, st["class_id"] == by_class["_cid"], "left")
            .join(by_student, F.col("student_id") == by_student["_stu"], "left")
            .select("student_id", "structures", "accounts"))


def statement_export(positions: DataFrame, students: DataFrame, classes: DataFrame,
                     currency: str = "KES") -> DataFrame:
    """Printable statement lines per bill of a known student."""
    st = students.select(F.col("id").alias("_stu"), "full_name", "admission_number",
                         F.col("class_id").alias("_cur"), "parent_name", "parent_phone")
    c = classes.select(F.col("id").alias("_cid"), F.col("name").alias("_cur_name"))
    term_label = F.regexp_replace(F.col("term"), "^([^_]*)_", "$1 ")
    period = F.concat_ws(" • ", F.col("academic_year"), term_label,
                         F.coalesce(F.col("class_name"), F.lit("")))
    return (positions.join(st, positions["student_id"] == st["_stu"], "inner")
            .join(c, F.col("_cur") == c["_cid"], "left")
            .select(F.col("id").alias("account_id"), "student_id", "full_name", "admission_number",
                    F.coalesce(F.col("_cur_name"), F.lit("Unassigned")).alias("current_class"),
                    period.alias("period_label"), "expected_amount", "total_paid", "balance",
                    F.upper(F.col("status")).alias("status_label"),
                    F.coalesce(F.col("parent_name"), F.col("parent_phone"), F.lit("N/A"))
                    .alias("contact"),
                    F.concat(F.lit(f"{currency} "), currency_text(F.col("balance")))
                    .alias("amount_text")))


def month_end_reconciliation(judged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per month of entry (UTC): payment submissions by outcome, bills created, and what is owed carried forward.

    ``judged`` has one row per payment id with its outcome. A month without payments and bills has no row.
    The running balance orders one row per month, so its single task stays as small as the calendar.
    """
    month = F.trunc("created_at", "month").alias("month")
    accepted = F.col("outcome") == payments.ACCEPTED
    paid = judged.groupBy(month).agg(
        F.count("*").alias("submitted_count"), F.sum("amount").alias("submitted_amount"),
        F.count_if(accepted).alias("accepted_count"), F.sum(F.when(accepted, F.col("amount"))).alias("accepted_amount"))
    billed = accounts.groupBy(month).agg(F.sum("expected_amount").alias("billed_amount"))
    rows = paid.join(billed, "month", "full_outer").fillna(0, ["submitted_count", "accepted_count"])
    money = {c: total(F.coalesce(c, F.lit(0))) for c in ("submitted_amount", "accepted_amount", "billed_amount")}
    rows = rows.withColumns(money)
    moved = F.col("billed_amount") - F.col("accepted_amount")
    rows = rows.withColumn("closing_balance", total(F.sum(moved).over(Window.orderBy("month"))))
    return rows.select(
        "month", "submitted_count", "submitted_amount", "accepted_count", "accepted_amount",
        (F.col("submitted_count") - F.col("accepted_count")).alias("rejected_count"),
        total(F.col("submitted_amount") - F.col("accepted_amount")).alias("rejected_amount"),
        "billed_amount", total(F.col("closing_balance") - moved).alias("opening_balance"), "closing_balance")


def student_positions(snapshot: DataFrame, accounts: DataFrame, new_bills: DataFrame, structures: DataFrame,
                      totals: DataFrame) -> DataFrame:
    """Fee position of every student of the change feed's snapshot or with a bill whose price exists.

    ``new_bills`` are bills that ``accounts`` lacks; they count among all bills and on their own.
    """
    bills = (accounts.select("id", "student_id", "fee_structure_id", "expected_amount", F.lit(0).alias("new"))
             .unionByName(new_bills.select("id", "student_id", "fee_structure_id", "expected_amount", F.lit(1).alias("new")))
             .join(structures.select(F.col("id").alias("fee_structure_id")), "fee_structure_id", "left_semi"))
    sums = (bills.join(totals, bills["id"] == totals["account_id"], "left").groupBy("student_id")
            .agg(F.count("*").alias("bill_count"), F.sum("new").alias("new_bill_count"),
                 F.sum("expected_amount").alias("expected"), F.sum("paid_sum").alias("paid")))
    rows = snapshot.select("student_id", "full_name", "class_id", "status").join(sums, "student_id", "full_outer")
    expected, paid = (total(F.coalesce(c, F.lit(0))) for c in ("expected", "paid"))
    return rows.select("student_id", "full_name", "class_id", "status",
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("bill_count", "new_bill_count")],
                       expected.alias("expected"), paid.alias("paid"), total(expected - paid).alias("balance"))


def daily_takings(ledger: DataFrame) -> DataFrame:
    """Accepted payments per day of entry (UTC), cashier and method.

    Methods compare without case and with any white space as one underscore; blank ones are NULL. NULL cashiers and
    NULL methods are groups of their own.
    """
    method = F.lower(F.regexp_replace(trim_ws("payment_method"), r"[\s\p{Z}]+", "_"))
    return ledger.groupBy(F.to_date("created_at").alias("day"), "recorded_by",
                          F.nullif(method, F.lit("")).alias("payment_method")).agg(
        F.count("*").alias("payment_count"), total(F.sum("amount")).alias("amount"))


def bill_settlement(accounts: DataFrame, structures: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """When each bill with a price was paid off, by which payment, and how many days it was open.

    Payments count by payment date, then id. The first with which their running total reaches the bill's amount settles
    it; a bill of 0 or less was settled when it was created. days_open runs to ``as_of`` while a bill is unsettled.
    The pooled bursary bill holds a large share of all payments, so totals run across partitions.
    """
    bills = accounts.join(structures.select(F.col("id").alias("fee_structure_id")), "fee_structure_id", "left_semi").select(
        F.col("id").alias("account_id"), "student_id", "created_at", F.coalesce("expected_amount", F.lit(0)).alias("due"))
    paid = ledger.select(F.col("student_fee_account_id").alias("account_id"), "payment_date", "id", "amount")
    running = running_total(paid, ["account_id"], ["payment_date", "id"], "amount", "so_far")
    reached = F.when(F.col("so_far") >= F.col("due"), F.struct("payment_date", "id"))
    # Only the first payment that reaches the amount matters, so payments meet the small side of their bill.
    settled = (running.join(bills.select("account_id", "due"), "account_id").groupBy("account_id")
               .agg(F.min(reached).alias("_by"), F.sum("amount").alias("_paid")))
    j = bills.join(settled, "account_id", "left")
    free = F.col("due") <= 0
    at = F.when(free, F.col("created_at")).otherwise(F.col("_by.payment_date"))
    return j.select("account_id", "student_id", total(F.col("due") - F.coalesce("_paid", F.lit(0))).alias("balance"),
                    at.alias("settled_at"), F.when(~free, F.col("_by.id")).alias("settling_payment_id"),
                    F.date_diff(F.coalesce(F.to_date(at), utc_date(as_of)), F.to_date("created_at")).alias("days_open"))


# Cross-check SQL (DuckDB dialect): join bills to accepted payments, then group.
# ``BALANCES_CTE`` adds ``ab``: one row per bill whose structure exists.
BALANCES_CTE = payments.JUDGED_PAYMENTS_CTE + """,
ab0 AS (
  SELECT a.id, a.student_id, a.fee_structure_id, fs.academic_year, fs.term,
         fs.class_id AS structure_class_id, c.name AS class_name,
         a.expected_amount AS bill_amount, fs.expected_amount AS price,
         CAST(coalesce(a.expected_amount, 0) AS DECIMAL(12,2)) AS expected_amount,
         CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS total_paid,
         count(p.id) AS payment_count
  FROM fee_accounts a
  JOIN fee_structures fs ON fs.id = a.fee_structure_id
  LEFT JOIN classes c ON c.id = fs.class_id
  LEFT JOIN accepted p ON p.student_fee_account_id = a.id
  GROUP BY ALL
),
ab AS (
  SELECT *, CAST(expected_amount - total_paid AS DECIMAL(18,2)) AS balance,
         CASE WHEN total_paid >= expected_amount THEN 'Cleared'
              WHEN total_paid > 0 THEN 'Partial' ELSE 'Not Paid' END AS status
  FROM ab0
)
"""

ACCOUNT_BALANCES_SQL = BALANCES_CTE + """
SELECT id, student_id, fee_structure_id, academic_year, term, class_name, expected_amount,
       total_paid, balance, status FROM ab
"""

STUDENT_BALANCES_SQL = BALANCES_CTE + """
SELECT student_id, count(*) AS account_count,
       CAST(sum(expected_amount) AS DECIMAL(18,2)) AS fee_expected,
       CAST(sum(total_paid) AS DECIMAL(18,2)) AS total_paid,
       CAST(sum(expected_amount) - sum(total_paid) AS DECIMAL(18,2)) AS balance,
       CASE WHEN sum(total_paid) >= sum(expected_amount) THEN 'Cleared'
            WHEN sum(total_paid) > 0 THEN 'Partial' ELSE 'Not Paid' END AS payment_status
FROM ab GROUP BY student_id
"""

FEE_STRUCTURE_OVERVIEW_SQL = BALANCES_CTE + """
SELECT fs.id AS fee_structure_id, fs.class_id, c.name AS class_name, fs.academic_year, fs.term,
       fs.expected_amount, coalesce(fs.archived, false) AS archived,
       count(ab.id) AS account_count,
       CAST(coalesce(sum(ab.total_paid), 0) AS DECIMAL(18,2)) AS total_collected,
       CAST(count(ab.id) * fs.expected_amount - coalesce(sum(ab.total_paid), 0) AS DECIMAL(18,2))
         AS total_outstanding,
       CAST(CASE WHEN coalesce(sum(ab.payment_count), 0) > 0
                 THEN count(ab.id) * fs.expected_amount - coalesce(sum(ab.total_paid), 0)
                 ELSE 0 END AS DECIMAL(18,2)) AS total_outstanding_legacy
FROM fee_structures fs
LEFT JOIN classes c ON c.id = fs.class_id
LEFT JOIN ab ON ab.fee_structure_id = fs.id
GROUP BY fs.id, fs.class_id, c.name, fs.academic_year, fs.term, fs.expected_amount, fs.archived
"""

FEE_DASHBOARD_SQL = BALANCES_CTE + """
SELECT CAST(coalesce(sum(expected_amount), 0) AS DECIMAL(18,2)) AS total_expected,
       CAST(coalesce(sum(total_paid), 0) AS DECIMAL(18,2)) AS total_collected,
       CAST(coalesce(sum(expected_amount), 0) - coalesce(sum(total_paid), 0) AS DECIMAL(18,2))
         AS total_outstanding,
       count(DISTINCT CASE WHEN balance > 0 THEN student_id END) AS students_with_balance,
       CAST(coalesce(sum(expected_amount * greatest(payment_count, 1)), 0)
            - coalesce(sum(total_paid), 0) AS DECIMAL(18,2)) AS total_outstanding_legacy,
       count(*) FILTER (WHERE balance > 0) AS students_with_balance_legacy
FROM ab
"""

TERM_STATEMENT_SQL = BALANCES_CTE + """
SELECT student_id, academic_year, term, false AS is_total,
       CAST(sum(expected_amount) AS DECIMAL(18,2)) AS expected,
       CAST(sum(total_paid) AS DECIMAL(18,2)) AS collected,
       CAST(sum(balance) AS DECIMAL(18,2)) AS balance
FROM ab GROUP BY student_id, academic_year, term
UNION ALL
SELECT student_id, NULL, NULL, true,
       CAST(sum(expected_amount) AS DECIMAL(18,2)), CAST(sum(total_paid) AS DECIMAL(18,2)),
       CAST(sum(balance) AS DECIMAL(18,2))
FROM ab GROUP BY student_id
"""

PROMOTION_STATUS_SQL = BALANCES_CTE + """
SELECT s.id AS student_id, s.full_name, s.class_id, c.name AS class_name, c.level_order,
       count(ab.id) AS account_count,
       CAST(coalesce(sum(ab.expected_amount), 0) AS DECIMAL(18,2)) AS total_expected,
       CAST(coalesce(sum(ab.total_paid), 0) AS DECIMAL(18,2)) AS total_paid,
       CAST(coalesce(sum(ab.expected_amount), 0) - coalesce(sum(ab.total_paid), 0)
            AS DECIMAL(18,2)) AS balance,
       CAST(coalesce(sum(ab.expected_amount * greatest(ab.payment_count, 1)), 0)
            AS DECIMAL(18,2)) AS total_expected_legacy,
       CAST(coalesce(sum(ab.expected_amount * greatest(ab.payment_count, 1)), 0)
            - coalesce(sum(ab.total_paid), 0) AS DECIMAL(18,2)) AS balance_legacy
FROM students s JOIN classes c ON c.id = s.class_id
LEFT JOIN ab ON ab.student_id = s.id
WHERE s.status = 'active'
GROUP BY s.id, s.full_name, s.class_id, c.name, c.level_order
"""

STUDENT_FEE_OVERVIEW_SQL = BALANCES_CTE + """
SELECT id, student_id, fee_structure_id, academic_year, term,
       CAST(CASE WHEN bill_amount > 0 THEN bill_amount ELSE coalesce(price, 0) END
            AS DECIMAL(12,2)) AS expected_amount,
       total_paid,
       CAST((CASE WHEN bill_amount > 0 THEN bill_amount ELSE coalesce(price, 0) END) - total_paid
            AS DECIMAL(18,2)) AS balance,
       CASE WHEN total_paid >= (CASE WHEN bill_amount > 0 THEN bill_amount
                                     ELSE coalesce(price, 0) END) THEN 'Cleared'
            WHEN total_paid > 0 THEN 'Partial' ELSE 'Not Paid' END AS status
FROM ab
"""

FEE_PAYMENT_HISTORY_SQL = payments.JUDGED_PAYMENTS_CTE + """
SELECT p.id, p.student_fee_account_id, a.student_id, fs.academic_year, fs.term,
       c.name AS class_name, p.amount, p.receipt_number, p.payment_date, p.payment_method,
       p.recorded_by, p.created_at
FROM accepted p
JOIN fee_accounts a ON a.id = p.student_fee_account_id
JOIN fee_structures fs ON fs.id = a.fee_structure_id
LEFT JOIN classes c ON c.id = fs.class_id
"""

RECENT_PAYMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY payment_date DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id, student_id, amount, receipt_number, payment_date, class_name
FROM (""" + FEE_PAYMENT_HISTORY_SQL + """) h
ORDER BY payment_date DESC NULLS LAST, id DESC LIMIT 5
"""

STUDENT_FEE_DOCUMENT_SQL = BALANCES_CTE + """,
cls AS (
  SELECT class_id,
         list({'fee_structure_id': id, 'academic_year': academic_year, 'term': term,
               'expected_amount': expected_amount} ORDER BY academic_year, term, id) AS structures
  FROM fee_structures GROUP BY class_id
),
acc AS (
  SELECT student_id,
         list({'account_id': id, 'fee_structure_id': fee_structure_id,
               'expected_amount': expected_amount, 'total_paid': total_paid, 'balance': balance}
              ORDER BY academic_year, term, id) AS accounts
  FROM ab GROUP BY student_id
)
SELECT s.id AS student_id, cls.structures, acc.accounts
FROM students s LEFT JOIN cls ON cls.class_id = s.class_id LEFT JOIN acc ON acc.student_id = s.id
"""

STATEMENT_EXPORT_SQL = BALANCES_CTE + """
SELECT ab.id AS account_id, ab.student_id, s.full_name, s.admission_number,
       coalesce(cc.name, 'Unassigned') AS current_class,
       ab.academic_year || ' • ' || regexp_replace(ab.term, '_', ' ') || ' • '
         || coalesce(ab.class_name, '') AS period_label,
       ab.expected_amount, ab.total_paid, ab.balance, upper(ab.status) AS status_label,
       coalesce(s.parent_name, s.parent_phone, 'N/A') AS contact,
       'KES ' || format('{:,.2f}', ab.balance) AS amount_text
FROM ab JOIN students s ON s.id = ab.student_id
LEFT JOIN classes cc ON cc.id = s.class_id
"""

STREAM_BALANCES_SQL = BALANCES_CTE + """
SELECT id, student_id, fee_structure_id, expected_amount, total_paid, balance, status FROM ab
"""

RECENT_PAYMENT_ENTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
       id, student_id, amount, receipt_number, payment_date, created_at, class_name
FROM (""" + FEE_PAYMENT_HISTORY_SQL + """) h
ORDER BY created_at DESC, id DESC LIMIT 20
"""

MONTH_END_RECONCILIATION_SQL = payments.JUDGED_PAYMENTS_CTE + """,
p AS (SELECT date_trunc('month', created_at)::DATE AS month, count(*) AS n, sum(amount) AS amount,
             count(*) FILTER (outcome = 'accepted') AS accepted_n, sum(amount) FILTER (outcome = 'accepted') AS accepted
      FROM judged GROUP BY 1),
b AS (SELECT date_trunc('month', created_at)::DATE AS month, sum(coalesce(expected_amount, 0)) AS billed
      FROM fee_accounts GROUP BY 1),
m AS (SELECT month, coalesce(n, 0) AS n, coalesce(amount, 0) AS amount, coalesce(accepted_n, 0) AS accepted_n,
             coalesce(accepted, 0) AS accepted, coalesce(billed, 0) AS billed FROM p FULL JOIN b USING (month))
SELECT month, n AS submitted_count, amount::DECIMAL(18,2) AS submitted_amount, accepted_n AS accepted_count,
       accepted::DECIMAL(18,2) AS accepted_amount, n - accepted_n AS rejected_count,
       (amount - accepted)::DECIMAL(18,2) AS rejected_amount, billed::DECIMAL(18,2) AS billed_amount,
       coalesce((SELECT sum(e.billed - e.accepted) FROM m e WHERE e.month < m.month), 0)::DECIMAL(18,2) AS opening_balance,
       (SELECT sum(e.billed - e.accepted) FROM m e WHERE e.month <= m.month)::DECIMAL(18,2) AS closing_balance
FROM m
"""

DAILY_TAKINGS_SQL = payments.JUDGED_PAYMENTS_CTE + r"""
SELECT created_at::DATE AS day, recorded_by,
       nullif(lower(regexp_replace(regexp_replace(payment_method, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'),
                                   '[\s\p{Z}]+', '_', 'g')), '') AS payment_method,
       count(*) AS payment_count, sum(amount)::DECIMAL(18,2) AS amount
FROM accepted GROUP BY 1, 2, 3
"""

BILL_SETTLEMENT_SQL = payments.JUDGED_PAYMENTS_CTE + """,
b AS (SELECT a.id, a.student_id, a.created_at, coalesce(a.expected_amount, 0) AS due FROM fee_accounts a
      WHERE a.fee_structure_id IN (SELECT id FROM fee_structures)),
r AS (SELECT student_fee_account_id AS id, id AS payment, payment_date,
             sum(amount) OVER (PARTITION BY student_fee_account_id ORDER BY payment_date, id ROWS UNBOUNDED PRECEDING) AS so_far
      FROM accepted),
f AS (SELECT DISTINCT ON (b.id) b.id, r.payment, r.payment_date FROM b JOIN r ON r.id = b.id AND r.so_far >= b.due
      WHERE b.due > 0 ORDER BY b.id, r.payment_date, r.payment),
j AS (SELECT b.*, f.payment, CASE WHEN due <= 0 THEN created_at ELSE f.payment_date END AS settled_at,
             (SELECT coalesce(sum(amount), 0) FROM accepted p WHERE p.student_fee_account_id = b.id) AS paid
      FROM b LEFT JOIN f ON f.id = b.id)
SELECT id AS account_id, student_id, (due - paid)::DECIMAL(18,2) AS balance, settled_at, payment AS settling_payment_id,
       (coalesce(settled_at::DATE, DATE '2027-01-01') - created_at::DATE)::INTEGER AS days_open FROM j
"""
