"""Student directory, search, paging, class counts and dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import total
from ..functions.sequence import global_ordinal, rank_small
from ..functions.text import clean_search_text, contains_like
from . import ledger

DIRECTORY_STUDENT_COLUMNS = ("id", "full_name", "admission_number", "gender", "date_of_birth",
                             "parent_name", "parent_phone", "alt_phone", "home_address",
                             "status", "class_id")


def class_roster(students: DataFrame, classes: DataFrame) -> DataFrame:
    """Every student with ``class_name`` and no fee columns: all that a search reads."""
    c = classes.select(F.col("id").alias("_cid"), F.col("name").alias("class_name"))
    return students.join(c, students["class_id"] == c["_cid"], "left").drop("_cid")


def student_directory(students: DataFrame, classes: DataFrame,
                      student_balances: DataFrame) -> DataFrame:
    """Every student (archived ones included) with class name and fee position.

    A student with no bill shows 0, 0, 0 and 'Not Paid'; otherwise 'Cleared'
    when the balance is <= 0, 'Partial' when something is paid.
    """
    b = student_balances.select(F.col("student_id").alias("_stu"),
                                F.col("fee_expected").alias("_exp"),
                                F.col("total_paid").alias("_paid"),
                                F.col("balance").alias("_bal"))
    out = class_roster(students, classes).join(b, F.col("id") == F.col("_stu"), "left")
    status = (F.when(F.col("_stu").isNull(), F.lit("Not Paid"))
              .when(F.col("_bal") <= 0, F.lit("Cleared"))
              .when(F.col("_paid") > 0, F.lit("Partial"))
              .otherwise(F.lit("Not Paid")))
    return out.select(
        *DIRECTORY_STUDENT_COLUMNS, "class_name", "date_joined", "profile_photo_url", "notes",
        "created_at",
        total(F.coalesce(F.col("_exp"), F.lit(0))).alias("fee_expected"),
        total(F.coalesce(F.col("_paid"), F.lit(0))).alias("total_paid"),
        total(F.coalesce(F.col("_bal"), F.lit(0))).alias("balance"),
        status.alias("payment_status"))


SEARCH_FIELDS = ("full_name", "admission_number", "parent_name", "parent_phone", "class_name")


def search_students(directory: DataFrame, query: str | None, class_id: int | None = None,
                    status: str | None = None, role: str = "OWNER") -> DataFrame:
    """Directory rows matching a free-text query, class and status.

    The query is cleaned (see ``clean_search_text``); an empty result filters
    nothing. A match is a case-insensitive substring of any search field,
    where '_' matches any one character. A TEACHER sees active students
    unless a status is given (scope the directory with ``access.scope_students``
    first).
    """
    cleaned = clean_search_text(query)
    df = directory
    if cleaned:
        match: Column = F.lit(False)
        for field in SEARCH_FIELDS:
            match = match | contains_like(field, cleaned)
        df = df.where(match)
    if class_id is not None:
        df = df.where(F.col("class_id") == F.lit(class_id))
    if status is not None:
        df = df.where(F.col("status") == F.lit(status))
    elif role != "OWNER":
        df = df.where(F.col("status") == F.lit("active"))
    return df


def student_count(matches: DataFrame, page_size: int = 12) -> DataFrame:
    """Exact match count and number of result pages (at least one)."""
    return matches.agg(F.count("*").alias("match_count")).select(
        "match_count",
        F.greatest(F.lit(1), F.ceil(F.col("match_count") / F.lit(page_size)))
        .cast("bigint").alias("page_count"))


def student_page(matches: DataFrame, page: int = 1, size: int = 12) -> DataFrame:
    """One page of matches by full name (binary order), then id.

    A top-(offset + size) per task, then a merge: no global sort of all matches.
    """
    page = max(1, int(page))
    offset = (page - 1) * size
    order = [F.col("full_name").asc_nulls_last(), F.col("id").asc()]
    rows = matches.orderBy(*order).offset(offset).limit(size)
    return (rank_small(rows, order, "_pos")
            .select((F.col("_pos") + F.lit(offset)).cast("bigint").alias("row_number"),
                    "id", "full_name", "admission_number", "class_name", "status"))


def lookup_students(directory: DataFrame, ids: DataFrame) -> DataFrame:
    """Directory rows for requested ids (column ``id``); unknown ids give nothing."""
    return directory.join(ids.select("id"), "id", "left_semi")


def recent_students(students: DataFrame, classes: DataFrame, k: int = 5) -> DataFrame:
    """The k newest students by created_at, ties by greater id; rank 1 is newest."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    top = students.orderBy(*order).limit(k)
    c = classes.select(F.col("id").alias("_cid"), F.col("name").alias("class_name"))
    ranked = rank_small(top, order, "rank")
    return (ranked.join(c, ranked["class_id"] == c["_cid"], "left")
            .select("rank", "id", "full_name", "admission_number", "class_name", "created_at"))


def _active_per_class(students: DataFrame) -> DataFrame:
    return (students.where((F.col("status") == "active") & F.col("class_id").isNotNull())
            .groupBy(F.col("class_id").alias("_cid"))
            .agg(F.count_distinct("id").alias("student_count")))


def class_distribution(classes: DataFrame, students: DataFrame) -> DataFrame:
    """Active students per class; empty classes give 0 (filter before the join)."""
    per = _active_per_class(students)
    return (classes.join(per, classes["id"] == per["_cid"], "left")
            .select(F.col("id").alias("class_id"), F.col("name").alias("class_name"),
                    "level_order",
                    F.coalesce(F.col("student_count"), F.lit(0)).cast("bigint")
                    .alias("student_count")))


def class_overview(classes: DataFrame, students: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per class: capacity, distinct active students, distinct teachers.

    Each side is aggregated on its own before the joins, so no distinct count
    runs over a joined fan-out.
    """
    per = _active_per_class(students)
    teachers = (assignments.groupBy(F.col("class_id").alias("_tcid"))
                .agg(F.count_distinct("teacher_id").alias("teacher_count")))
    return (classes.join(per, classes["id"] == per["_cid"], "left")
            .join(teachers, classes["id"] == teachers["_tcid"], "left")
            .select("id", "name", "capacity", "level_order",
                    F.coalesce(F.col("student_count"), F.lit(0)).cast("bigint")
                    .alias("student_count"),
                    F.coalesce(F.col("teacher_count"), F.lit(0)).cast("bigint")
                    .alias("teacher_count")))


def owner_dashboard(students: DataFrame, classes: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row of school counts. Each table is reduced to one row and the rows
    are added up (a union, not a join)."""
    s = students.agg(F.count_if(F.col("status") == "active").alias("active_students"),
                     F.count_if(F.col("status") == "graduated").alias("graduated_students"))
    c = classes.agg(F.count("*").alias("class_count"))
    p = profiles.agg(F.count_if(F.col("role") == "TEACHER").alias("teacher_count"))
    parts = s.unionByName(c, allowMissingColumns=True).unionByName(p, allowMissingColumns=True)
    cols = ["active_students", "graduated_students", "class_count", "teacher_count"]
    return parts.agg(*[F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(x) for x in cols])


def list_fee_structures(overview: DataFrame) -> DataFrame:
    """Unarchived prices in listing order: year descending (as text), term,
    class name, id."""
    order = [F.col("academic_year").desc(), F.col("term").asc(),
             F.col("class_name").asc_nulls_last(), F.col("fee_structure_id").asc()]
    rows = overview.where(~F.col("archived"))
    return (global_ordinal(rows, order, "ordinal")
            .select(F.col("ordinal").cast("int").alias("ordinal"), "fee_structure_id",
                    "class_name", "academic_year", "term", "expected_amount", "account_count",
                    "total_collected", "total_outstanding"))


# Cross-check SQL (DuckDB dialect).
DIRECTORY_CTE = ledger.BALANCES_CTE + """,
sb AS (
  SELECT student_id, sum(expected_amount) AS fee_expected, sum(total_paid) AS total_paid,
         sum(expected_amount) - sum(total_paid) AS balance
  FROM ab GROUP BY student_id
),
directory AS (
  SELECT s.id, s.full_name, s.admission_number, s.gender, s.date_of_birth, s.parent_name,
         s.parent_phone, s.alt_phone, s.home_address, s.status, s.class_id,
         c.name AS class_name, s.date_joined, s.profile_photo_url, s.notes, s.created_at,
         CAST(coalesce(sb.fee_expected, 0) AS DECIMAL(18,2)) AS fee_expected,
         CAST(coalesce(sb.total_paid, 0) AS DECIMAL(18,2)) AS total_paid,
         CAST(coalesce(sb.balance, 0) AS DECIMAL(18,2)) AS balance,
         CASE WHEN sb.student_id IS NULL THEN 'Not Paid'
              WHEN sb.balance <= 0 THEN 'Cleared'
              WHEN sb.total_paid > 0 THEN 'Partial' ELSE 'Not Paid' END AS payment_status
  FROM students s LEFT JOIN classes c ON c.id = s.class_id
  LEFT JOIN sb ON sb.student_id = s.id
)
"""

STUDENT_DIRECTORY_SQL = DIRECTORY_CTE + "SELECT * FROM directory"


def search_sql(cleaned: str, select: str = "*") -> str:
    """Cross-check SQL for a directory search with an already cleaned query."""
    if cleaned:
        pat = "'%" + cleaned.replace("'", "''") + "%'"
        cond = " OR ".join(f"coalesce({f} ILIKE {pat}, false)" for f in SEARCH_FIELDS)
    else:
        cond = "true"
    return DIRECTORY_CTE + f", matches AS (SELECT * FROM directory WHERE {cond})\n" \
        f"SELECT {select} FROM matches"


RECENT_STUDENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s.created_at DESC, s.id DESC) AS INTEGER) AS rank,
       s.id, s.full_name, s.admission_number, c.name AS class_name, s.created_at
FROM students s LEFT JOIN classes c ON c.id = s.class_id
ORDER BY s.created_at DESC, s.id DESC LIMIT 5
"""

CLASS_DISTRIBUTION_SQL = """
SELECT c.id AS class_id, c.name AS class_name, c.level_order, count(s.id) AS student_count
FROM classes c LEFT JOIN students s ON s.class_id = c.id AND s.status = 'active'
GROUP BY c.id, c.name, c.level_order
"""

CLASS_OVERVIEW_SQL = """
SELECT c.id, c.name, c.capacity, c.level_order,
       (SELECT count(DISTINCT s.id) FROM students s
         WHERE s.class_id = c.id AND s.status = 'active') AS student_count,
       (SELECT count(DISTINCT a.teacher_id) FROM class_assignments a
         WHERE a.class_id = c.id) AS teacher_count
FROM classes c
"""

OWNER_DASHBOARD_SQL = """
SELECT (SELECT count(*) FROM students WHERE status = 'active') AS active_students,
       (SELECT count(*) FROM students WHERE status = 'graduated') AS graduated_students,
       (SELECT count(*) FROM classes) AS class_count,
       (SELECT count(*) FROM staff_profiles WHERE role = 'TEACHER') AS teacher_count
"""

LIST_FEE_STRUCTURES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY academic_year DESC, term, class_name NULLS LAST,
                                        fee_structure_id) AS INTEGER) AS ordinal,
       fee_structure_id, class_name, academic_year, term, expected_amount, account_count,
       total_collected, total_outstanding
FROM (""" + ledger.FEE_STRUCTURE_OVERVIEW_SQL + """) o
WHERE NOT archived
"""
