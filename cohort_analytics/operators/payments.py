"""Payment intake: judge every submission in the payment feed.

The feed holds payment submissions as received: replays of a row (same id,
same content), reused receipts, blank receipts, bad amounts, missing dates
and payments for bills that do not exist. Every ledger figure counts only the
submissions this module accepts.

Plan shape (per distinct payment id):

1. ``dropDuplicates(['id'])``: replayed copies collapse in the map-side
   partial aggregate, so even an id replayed a huge number of times costs one
   row per task.
2. A left join to the bills (one row each) for the bill amount and its
   price. The pooled bursary bill holds a large share of all payments, so this
   join relies on adaptive skew-join splitting; the price list is small and
   broadcast by the optimizer's size check.
3. The judged rows are written once as a table below the checkpoint folder,
   because two branches read them.
4. Reused receipts: the first submission per receipt (by created_at, then
   id) among those that pass every other rule is an aggregate, joined back on
   the receipt -- no window, so no receipt, however common, is sorted in one
   task; rejected submissions skip this step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..sources.sinks import materialize

ACCEPTED = "accepted"
PAYMENT_OUTCOMES = ("unknown_account", "bad_amount", "missing_date", "empty_receipt",
                    "zero_price", "duplicate_receipt", ACCEPTED)

PAYMENT_COLUMNS = ("id", "student_fee_account_id", "amount", "receipt_number", "payment_date",
                   "recorded_by", "payment_method", "fee_ledger_id", "created_at", "updated_at")


def bill_prices(accounts: DataFrame, structures: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Each bill with its own amount, its structure's price (NULL if the structure is gone) and other ``columns``."""
    prices = structures.select(F.col("id").alias("_sid"), F.col("expected_amount").alias("price"))
    return (accounts.select(F.col("id").alias("bill_id"), "fee_structure_id",
                            F.col("expected_amount").alias("bill_amount"), *columns)
            .join(prices, F.col("fee_structure_id") == F.col("_sid"), "left")
            .drop("_sid"))


def _ruled(payments: DataFrame, accounts: DataFrame, structures: DataFrame,
           columns: tuple[str, ...], bill_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct payment id with ``_early``, the first rule it breaks by itself (NULL: none)."""
    subs = (payments.select(*columns)
            .dropDuplicates(["id"])
            .withColumn("receipt_number", trim_ws("receipt_number")))
    bills = bill_prices(accounts, structures, bill_columns).drop("fee_structure_id")
    joined = subs.join(bills, subs["student_fee_account_id"] == bills["bill_id"], "left")
    amount_missing = F.col("bill_amount").isNull() | (F.col("bill_amount") == 0)
    price_missing = F.col("price").isNull() | (F.col("price") == 0)
    early = (F.when(F.col("bill_id").isNull(), F.lit("unknown_account"))
             .when(F.col("amount") <= 0, F.lit("bad_amount"))
             .when(F.col("payment_date").isNull(), F.lit("missing_date"))
             .when(F.col("receipt_number") == "", F.lit("empty_receipt"))
             .when(amount_missing & price_missing, F.lit("zero_price")))
    return joined.withColumn("_early", early)


def judge_payments(payments: DataFrame, accounts: DataFrame, structures: DataFrame,
                   prior_receipts: DataFrame | None = None, bill_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct payment id with its outcome.

    Rules, the first failing one wins: ``unknown_account`` (no such bill),
    ``bad_amount`` (amount <= 0), ``missing_date``, ``empty_receipt`` (blank
    after trimming), ``zero_price`` (bill amount 0 or NULL and its price 0 or
    missing), ``duplicate_receipt`` (an earlier submission, by created_at then
    id, that passes every other rule holds the same trimmed receipt), else
    ``accepted``. Receipts compare case-sensitively. Overpayment is accepted.

    Returns every payment column (``receipt_number`` trimmed), plus
    ``bill_amount``, ``price``, the ``bill_columns`` of its bill and ``outcome``.

    ``prior_receipts`` (column ``receipt_number``) holds receipts already taken
    by earlier submissions, for a feed judged in arrival-ordered pieces.
    """
    judged = _ruled(payments, accounts, structures, PAYMENT_COLUMNS, bill_columns)
    # Both branches below read the judged rows: compute them once.
    judged = materialize(judged.select(*PAYMENT_COLUMNS, "bill_amount", "price", *bill_columns, "_early"),
                         "judged_payments")
    # The first submission per receipt among those passing every other rule,
    # as an aggregate (partial aggregation first, so a receipt reused by a
    # huge number of submissions costs one row per task), joined back.
    candidates = judged.where(F.col("_early").isNull())
    firsts = (candidates.groupBy(F.col("receipt_number").alias("_r"))
              .agg(F.min(F.struct("created_at", "id"))["id"].alias("_first")))
    if prior_receipts is not None:  # a receipt that was taken before has no first submission here
        firsts = firsts.join(prior_receipts.select(F.col("receipt_number").alias("_r")), "_r", "left_anti")
    ranked = (candidates.join(firsts, candidates["receipt_number"] == firsts["_r"], "left")
              .withColumn("outcome", F.when(F.col("id") == F.col("_first"), F.lit(ACCEPTED))
                          .otherwise(F.lit("duplicate_receipt"))))
    rejected = judged.where(F.col("_early").isNotNull()).withColumn("outcome", F.col("_early"))
    cols = [*PAYMENT_COLUMNS, "bill_amount", "price", *bill_columns, "outcome"]
    return ranked.select(*cols).unionByName(rejected.select(*cols))


_RULE_COLUMNS = ("id", "student_fee_account_id", "amount", "receipt_number", "payment_date", "created_at")


def accept_payments(payments: DataFrame, accounts: DataFrame, structures: DataFrame,
                    columns: tuple[str, ...] = PAYMENT_COLUMNS) -> DataFrame:
    """The ledger alone: ``columns`` of the submissions that ``judge_payments`` accepts.

    Each receipt's first submission that passes every other rule is an accepted one, so one aggregate finds them:
    nothing is stored or joined back, and only the columns asked for are read and shuffled.
    """
    needed = tuple(dict.fromkeys((*_RULE_COLUMNS, *columns)))
    valid = _ruled(payments, accounts, structures, needed).where(F.col("_early").isNull())
    rest = [c for c in columns if c not in ("created_at", "id", "receipt_number")]
    first = valid.groupBy("receipt_number").agg(F.min(F.struct("created_at", "id", *rest)).alias("_p"))
    return first.select(*["receipt_number" if c == "receipt_number" else F.col(f"_p.{c}").alias(c) for c in columns])


def accepted_payments(judged: DataFrame) -> DataFrame:
    """The ledger: accepted submissions, one row per payment id."""
    return judged.where(F.col("outcome") == ACCEPTED).select(*PAYMENT_COLUMNS)


def payment_totals(ledger: DataFrame) -> DataFrame:
    """Per bill: total paid and payment count (partial aggregation first, so the
    pooled bursary bill costs one row per task before the shuffle)."""
    return (ledger.groupBy(F.col("student_fee_account_id").alias("account_id"))
            .agg(F.sum("amount").alias("paid_sum"), F.count("*").alias("payment_count")))


def repair_on_payment(accounts: DataFrame, judged: DataFrame) -> DataFrame:
    """Bills that take an accepted payment with a zero or NULL amount get their price."""
    touched = (judged.where((F.col("outcome") == ACCEPTED)
                            & (F.col("bill_amount").isNull() | (F.col("bill_amount") == 0)))
               .select(F.col("student_fee_account_id").alias("_bill"), "price")
               .dropDuplicates(["_bill"]))
    return (accounts.join(touched, accounts["id"] == touched["_bill"], "left")
            .withColumn("expected_amount",
                        F.when(F.col("_bill").isNotNull(), F.col("price"))
                        .otherwise(F.col("expected_amount")))
            .drop("_bill", "price"))


# Cross-check SQL (DuckDB dialect) over the raw tables, written join-then-filter
# with a correlated EXISTS for reused receipts, independent of the plan above.
# ``JUDGED_PAYMENTS_CTE`` defines ``judged`` (every distinct id with its outcome)
# and ``accepted`` (the ledger); queries append their own SELECT.
JUDGED_PAYMENTS_CTE = r"""
WITH subs AS (
  SELECT DISTINCT ON (id) id, student_fee_account_id, amount,
         regexp_replace(receipt_number, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')
           AS receipt_number,
         payment_date, recorded_by, payment_method, created_at
  FROM fee_payments
),
judged0 AS (
  SELECT s.*, a.expected_amount AS bill_amount, fs.expected_amount AS price,
    CASE WHEN a.id IS NULL THEN 'unknown_account'
         WHEN s.amount <= 0 THEN 'bad_amount'
         WHEN s.payment_date IS NULL THEN 'missing_date'
         WHEN s.receipt_number = '' THEN 'empty_receipt'
         WHEN coalesce(a.expected_amount, 0) = 0 AND coalesce(fs.expected_amount, 0) = 0
           THEN 'zero_price'
    END AS early
  FROM subs s
  LEFT JOIN fee_accounts a ON a.id = s.student_fee_account_id
  LEFT JOIN fee_structures fs ON fs.id = a.fee_structure_id
),
judged AS (
  SELECT j.*,
    CASE WHEN j.early IS NOT NULL THEN j.early
         WHEN EXISTS (SELECT 1 FROM judged0 e
                      WHERE e.early IS NULL AND e.receipt_number = j.receipt_number
                        AND (e.created_at < j.created_at
                             OR (e.created_at = j.created_at AND e.id < j.id)))
           THEN 'duplicate_receipt'
         ELSE 'accepted' END AS outcome
  FROM judged0 j
),
accepted AS (SELECT * FROM judged WHERE outcome = 'accepted')
"""

RECORD_PAYMENTS_SQL = JUDGED_PAYMENTS_CTE + """
SELECT id, student_fee_account_id, amount, receipt_number, payment_date, outcome FROM judged
"""
