"""Price-list and ledger changes: new prices, repricing, retirement, payment
amendments and voids. Each judges a request table and returns one outcome per
request; the appliers produce the changed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sequence import append_ids
from ..functions.text import trim_ws
from .payments import PAYMENT_COLUMNS
from ..functions.times import instant, utc_text


def create_fee_structures(requests: DataFrame, structures: DataFrame,
                          students: DataFrame) -> DataFrame:
    """Judge new prices (request_id, class_id, academic_year, term, expected_amount).

    'bad_year' (under four characters after trimming), 'bad_amount' (<= 0),
    'exists' (the class, year and term is priced, or an earlier request in the
    batch creates it), else 'created'. accounts_created counts the class's
    active students for created prices.
    """
    r = requests.select("request_id", "class_id", trim_ws("academic_year").alias("academic_year"),
                        "term", "expected_amount")
    have = structures.select(F.col("class_id").alias("_c"), F.col("academic_year").alias("_y"),
                             F.col("term").alias("_t"), F.lit(True).alias("_priced")) \
        .dropDuplicates(["_c", "_y", "_t"])
    j = r.join(have, (r["class_id"] == have["_c"]) & (r["academic_year"] == have["_y"])
               & (r["term"] == have["_t"]), "left")
    early = (F.when(F.coalesce(F.char_length("academic_year"), F.lit(0)) < 4, F.lit("bad_year"))
             .when(F.coalesce(F.col("expected_amount") <= 0, F.lit(True)), F.lit("bad_amount"))
             .when(F.col("_priced").isNotNull(), F.lit("exists")))
    j = j.withColumn("_early", early)
    # The first valid request per (class, year, term) creates the price.
    key = ["class_id", "academic_year", "term"]
    first = (j.where(F.col("_early").isNull())
             .groupBy(*[F.col(c).alias(f"_f_{c}") for c in key])
             .agg(F.min("request_id").alias("_first")))
    j = j.join(first, [j[c] == first[f"_f_{c}"] for c in key], "left")
    outcome = F.coalesce(F.col("_early"),
                         F.when(F.col("request_id") != F.col("_first"), F.lit("exists")),
                         F.lit("created"))
    active = (students.where((F.col("status") == "active") & F.col("class_id").isNotNull())
              .groupBy(F.col("class_id").alias("_ac")).agg(F.count("*").alias("_n")))
    judged = j.withColumn("outcome", outcome)
    return (judged.join(active, judged["class_id"] == active["_ac"], "left")
            .select("request_id", "class_id", "academic_year", "term", "expected_amount",
                    "outcome",
                    F.when(F.col("outcome") == "created", F.coalesce(F.col("_n"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("accounts_created")))


def created_structures(judged: DataFrame, structures: DataFrame, as_of) -> DataFrame:
    ts = instant(as_of)
    ok = judged.where(F.col("outcome") == "created").select(
        "request_id", "class_id", "academic_year", "term",
        F.col("expected_amount").cast("decimal(12,2)").alias("expected_amount"),
        F.lit(False).alias("archived"), ts.alias("created_at"), ts.alias("updated_at"))
    return append_ids(ok, structures, [F.col("request_id")])


def bills_for_new_structures(new_structures: DataFrame, students: DataFrame,
                             accounts: DataFrame, as_of) -> DataFrame:
    """One bill per active student of the class at the new price."""
    ts = instant(as_of)
    st = students.where(F.col("status") == "active").select(
        F.col("id").alias("student_id"), F.col("class_id").alias("_c"))
    pairs = new_structures.join(st, new_structures["class_id"] == st["_c"], "inner").select(
        "student_id", F.col("id").alias("fee_structure_id"), "expected_amount",
        ts.alias("created_at"), ts.alias("updated_at"))
    return append_ids(pairs, accounts, [F.col("fee_structure_id"), F.col("student_id")]) \
        .select(*accounts.columns)


def reprice_structures(requests: DataFrame, structures: DataFrame,
                       accounts: DataFrame) -> DataFrame:
    """Judge price changes (fee_structure_id, new_price): unknown, archived, repriced.

    A repriced structure overwrites the amount of every bill on it, paid or not.
    """
    s = structures.select(F.col("id").alias("_sid"), "archived")
    n = accounts.groupBy(F.col("fee_structure_id").alias("_f")).agg(F.count("*").alias("_n"))
    j = (requests.join(s, requests["fee_structure_id"] == s["_sid"], "left")
         .join(n, requests["fee_structure_id"] == n["_f"], "left"))
    outcome = (F.when(F.col("_sid").isNull(), F.lit("unknown"))
               .when(F.coalesce(F.col("archived"), F.lit(False)), F.lit("archived"))
               .otherwise(F.lit("repriced")))
    return j.select("fee_structure_id", outcome.alias("outcome"),
                    F.when(outcome == "repriced", F.col("new_price").cast("decimal(12,2)"))
                    .alias("new_price"),
                    F.when(outcome == "repriced", F.coalesce(F.col("_n"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("accounts_repriced"))


PRICE_KEY = ["class_id", "academic_year", "term"]


def edit_fee_structures(requests: DataFrame, structures: DataFrame, classes: DataFrame,
                        accounts: DataFrame) -> DataFrame:
    """Judge edits (fee_structure_id, class_id, academic_year, term, expected_amount), one per price.

    All are judged against the prices before the run, so two prices cannot swap keys. 'unknown' (no such price),
    'bad_amount' (<= 0), 'archived', 'unknown_class', 'taken' (another price holds the asked class, year and term,
    or the valid request of a price with a smaller id asks for it too), else 'edited'.

    Shows the asked values of edited prices and the stored ones of others; bills_repriced counts the bills that take
    the new amount.
    """
    asked = requests.select("fee_structure_id", *[F.col(c).alias(f"_{c}") for c in (*PRICE_KEY, "expected_amount")])
    stored = structures.withColumnRenamed("id", "_id")
    known = classes.select(F.col("id").alias("_known")).distinct()
    # A key has one holder; the first and last id tell whether that is another price.
    holders = structures.groupBy(*[F.col(c).alias(f"_h_{c}") for c in PRICE_KEY]).agg(
        F.min("id").alias("_low"), F.max("id").alias("_high"))
    j = (asked.join(stored, asked["fee_structure_id"] == stored["_id"], "left")
         .join(known, F.col("_class_id") == F.col("_known"), "left")
         .join(holders, [F.col(f"_{c}") == F.col(f"_h_{c}") for c in PRICE_KEY], "left"))
    held = (F.col("_low") != F.col("fee_structure_id")) | (F.col("_high") != F.col("fee_structure_id"))
    j = j.withColumn("_early", F.when(F.col("_id").isNull(), "unknown")
                     .when(F.coalesce(F.col("_expected_amount") <= 0, F.lit(True)), "bad_amount")
                     .when(F.coalesce("archived", F.lit(False)), "archived")
                     .when(F.col("_known").isNull(), "unknown_class")
                     .when(F.coalesce(held, F.lit(False)), "taken"))
    first = j.where(F.col("_early").isNull()).groupBy(*[F.col(f"_{c}").alias(f"_f_{c}") for c in PRICE_KEY]).agg(
        F.min("fee_structure_id").alias("_first"))
    j = j.join(first, [F.col(f"_{c}").eqNullSafe(F.col(f"_f_{c}")) for c in PRICE_KEY], "left")
    outcome = F.coalesce("_early", F.when(F.col("_first") != F.col("fee_structure_id"), "taken"), F.lit("edited"))
    j = j.withColumn("outcome", outcome)
    bills = accounts.groupBy(F.col("fee_structure_id").alias("_billed")).agg(F.count("*").alias("_bills"))
    edited = F.col("outcome") == "edited"
    return j.join(bills, F.col("fee_structure_id") == F.col("_billed"), "left").select(
        "fee_structure_id", "outcome",
        *[F.when(edited, F.col(f"_{c}")).otherwise(F.col(c)).cast(structures.schema[c].dataType).alias(c)
          for c in (*PRICE_KEY, "expected_amount")],
        F.when(edited, F.coalesce("_bills", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("bills_repriced"))


def apply_edits(structures: DataFrame, judged: DataFrame, as_of) -> DataFrame:
    """The price list after the edits."""
    new = judged.where(F.col("outcome") == "edited").select(
        F.col("fee_structure_id").alias("_e"), *[F.col(c).alias(f"_{c}") for c in (*PRICE_KEY, "expected_amount")])
    j, hit = structures.join(new, structures["id"] == new["_e"], "left"), F.col("_e").isNotNull()
    repl = {c: F.when(hit, F.col(f"_{c}")).otherwise(F.col(c)) for c in (*PRICE_KEY, "expected_amount")}
    repl["updated_at"] = F.when(hit, instant(as_of)).otherwise(F.col("updated_at"))
    return j.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in structures.columns])


def edited_prices(judged: DataFrame) -> DataFrame:
    """Edits as price changes, for ``apply_prices``."""
    return judged.select("fee_structure_id", F.when(F.col("outcome") == "edited", "repriced").alias("outcome"),
                         F.col("expected_amount").alias("new_price"))


def apply_prices(df: DataFrame, judged: DataFrame, key: str, as_of) -> DataFrame:
    """``df`` (structures keyed by id, or bills keyed by fee_structure_id) with
    expected_amount set to the new price of repriced structures."""
    p = judged.where(F.col("outcome") == "repriced").select(
        F.col("fee_structure_id").alias("_p"), F.col("new_price").alias("_price"))
    j = df.join(p, df[key] == p["_p"], "left")
    hit = F.col("_p").isNotNull()
    repl = {"expected_amount": F.when(hit, F.col("_price")).otherwise(F.col("expected_amount")),
            "updated_at": F.when(hit, instant(as_of)).otherwise(F.col("updated_at"))}
    return j.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in df.columns])


def retire_structures(requests: DataFrame, structures: DataFrame, accounts: DataFrame,
                      ledger: DataFrame) -> DataFrame:
    """Judge retirements (fee_structure_id): unknown, already_archived, archived
    (some bill on it has an accepted payment; all bills are checked), deleted."""
    s = structures.select(F.col("id").alias("_sid"), "archived")
    paid = (ledger.select(F.col("student_fee_account_id").alias("id"))
            .join(accounts.select("id", "fee_structure_id"), "id", "inner")
            .select(F.col("fee_structure_id").alias("_paid")).distinct())
    n = accounts.groupBy(F.col("fee_structure_id").alias("_f")).agg(F.count("*").alias("_n"))
    j = (requests.join(s, requests["fee_structure_id"] == s["_sid"], "left")
         .join(paid, requests["fee_structure_id"] == paid["_paid"], "left")
         .join(n, requests["fee_structure_id"] == n["_f"], "left"))
    outcome = (F.when(F.col("_sid").isNull(), F.lit("unknown"))
               .when(F.coalesce(F.col("archived"), F.lit(False)), F.lit("already_archived"))
               .when(F.col("_paid").isNotNull(), F.lit("archived"))
               .otherwise(F.lit("deleted")))
    return j.select("fee_structure_id", outcome.alias("outcome"),
                    F.when(outcome == "deleted", F.coalesce(F.col("_n"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("accounts_deleted"))


def apply_retirements(structures: DataFrame, accounts: DataFrame, judged: DataFrame,
                      as_of) -> tuple[DataFrame, DataFrame]:
    """(structures with archived set and deleted ones removed, bills without
    those of deleted structures)."""
    arch = judged.where(F.col("outcome") == "archived").select(
        F.col("fee_structure_id").alias("_a"))
    gone = judged.where(F.col("outcome") == "deleted").select(F.col("fee_structure_id").alias("id"))
    j = structures.join(arch, structures["id"] == arch["_a"], "left")
    hit = F.col("_a").isNotNull()
    repl = {"archived": F.when(hit, F.lit(True)).otherwise(F.col("archived")),
            "updated_at": F.when(hit, instant(as_of)).otherwise(F.col("updated_at"))}
    s = j.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in structures.columns])
    return (s.join(gone, "id", "left_anti"),
            accounts.join(gone.withColumnRenamed("id", "fee_structure_id"), "fee_structure_id",
                          "left_anti"))


def amend_payments(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Judge amendments (payment_id, amount, receipt_number, payment_date).

    'unknown_payment' (not an accepted payment), 'bad_amount' (<= 0),
    'duplicate_receipt' (another accepted payment holds the new receipt, or a
    valid request for a smaller payment_id takes it), else 'amended'. The bill
    never changes.
    """
    cur = ledger.select(F.col("id").alias("_pid"), F.col("student_fee_account_id").alias("_bill"),
                        F.col("amount").alias("_amt"), F.col("receipt_number").alias("_rcpt"),
                        F.col("payment_date").alias("_date"))
    holders = ledger.select(F.col("receipt_number").alias("_hr"), F.col("id").alias("_hid"))
    r = requests.withColumn("_new_rcpt", trim_ws("receipt_number"))
    j = r.join(cur, r["payment_id"] == cur["_pid"], "left")
    clash = (j.join(holders, (j["_new_rcpt"] == holders["_hr"])
                    & (j["payment_id"] != holders["_hid"]),
                    "left_semi").select(F.col("payment_id").alias("_clash")).distinct())
    j = j.join(clash, j["payment_id"] == clash["_clash"], "left")
    valid = F.col("_pid").isNotNull() & (F.col("amount") > 0) & F.col("_clash").isNull()
    first = (j.where(valid).groupBy(F.col("_new_rcpt").alias("_fr"))
             .agg(F.min("payment_id").alias("_first")))
    j = j.join(first, F.col("_new_rcpt") == F.col("_fr"), "left")
    outcome = (F.when(F.col("_pid").isNull(), F.lit("unknown_payment"))
               .when(F.coalesce(F.col("amount") <= 0, F.lit(True)), F.lit("bad_amount"))
               .when(F.col("_clash").isNotNull() | (F.col("_first") < F.col("payment_id")),
                     F.lit("duplicate_receipt"))
               .otherwise(F.lit("amended")))
    ok = outcome == "amended"
    return j.select("payment_id", outcome.alias("outcome"),
                    F.col("_bill").alias("student_fee_account_id"),
                    F.when(ok, F.col("amount").cast("decimal(12,2)")).otherwise(F.col("_amt"))
                    .alias("amount"),
                    F.when(ok, F.col("_new_rcpt")).otherwise(F.col("_rcpt"))
                    .alias("receipt_number"),
                    F.when(ok, F.col("payment_date")).otherwise(F.col("_date"))
                    .alias("payment_date"))


def apply_amendments(ledger: DataFrame, judged: DataFrame, as_of) -> DataFrame:
    a = judged.where(F.col("outcome") == "amended").select(
        F.col("payment_id").alias("_a"), F.col("amount").alias("_amt"),
        F.col("receipt_number").alias("_rcpt"), F.col("payment_date").alias("_date"))
    j = ledger.join(a, ledger["id"] == a["_a"], "left")
    hit = F.col("_a").isNotNull()
    repl = {"amount": F.when(hit, F.col("_amt")).otherwise(F.col("amount")),
            "receipt_number": F.when(hit, F.col("_rcpt")).otherwise(F.col("receipt_number")),
            "payment_date": F.when(hit, F.col("_date")).otherwise(F.col("payment_date")),
            "updated_at": F.when(hit, instant(as_of)).otherwise(F.col("updated_at"))}
    return j.select(*[repl[c].alias(c) if c in repl else F.col(c) for c in PAYMENT_COLUMNS])


def void_payments(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Judge voids (payment_id): 'voided' for an accepted payment, else 'not_found'."""
    cur = ledger.select(F.col("id").alias("_pid"), F.col("amount").alias("_amt"))
    r = requests.select("payment_id").distinct()
    j = r.join(cur, r["payment_id"] == cur["_pid"], "left")
    return j.select("payment_id",
                    F.when(F.col("_pid").isNotNull(), F.lit("voided")).otherwise(F.lit("not_found"))
                    .alias("outcome"), F.col("_amt").alias("amount"))


def payment_audit_rows(before: DataFrame, after: DataFrame | None, action: str, actor,
                       as_of) -> DataFrame:
    """Audit rows for changed payments: before and after as JSON (NULLs kept)."""
    opts = {"ignoreNullFields": "false"}
    b = before.select(F.col("id").alias("record_id"),
                      F.to_json(F.struct(*PAYMENT_COLUMNS), opts).alias("before_data"))
    if after is None:
        rows = b.withColumn("after_data", F.lit(None).cast("string"))
    else:
        a = after.select(F.col("id").alias("record_id"),
                         F.to_json(F.struct(*PAYMENT_COLUMNS), opts).alias("after_data"))
        rows = b.join(a, "record_id", "inner")
    return rows.select(F.xxhash64(F.lit("fee_payments"), "record_id", F.lit(action),
                                  F.lit(utc_text(as_of))).alias("id"),
                       F.lit("fee_payments").alias("table_name"), "record_id",
                       F.lit(action).alias("action"),
                       F.lit(actor).cast("bigint").alias("changed_by"),
                       "before_data", "after_data", instant(as_of).alias("created_at"))
