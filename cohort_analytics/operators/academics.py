"""Academic results: term totals, dense-ranked merit lists, subject averages.

Marks carry no year or class: a student is ranked in the *current* class,
and students without a class rank together as one class.

Ranks are dense ranks by (total desc, rounded average desc). A dense rank
depends only on the distinct sort keys, so the distinct (group, total,
average) values are numbered in a range-partitioned sort and joined back. A
school-wide rank over one term never sorts the students of that term in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import (mean_percentage, mean_units_to_cents_sql, percentage_fine,
                               percentage_fine_sql, round2)
from ..functions.sequence import grouped_ordinal
from ..sources.sinks import materialize


def academic_marks(marks: DataFrame, subjects: DataFrame) -> DataFrame:
    """Every mark whose subject exists, with the subject's name."""
    s = subjects.select(F.col("id").alias("_sid"), F.col("name").alias("subject_name"))
    return (marks.join(s, marks["subject_id"] == s["_sid"], "inner")
            .select("id", "student_id", "subject_id", "subject_name", "term", "score", "max_score"))


def dense_rank_by_keys(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Dense rank of ``rows`` within ``group`` by ``order`` (all descending).

    The dense rank of a key is its position among the group's *distinct*
    keys, so the distinct keys are numbered with ``grouped_ordinal`` (range
    partitioned, no window over a whole group) and joined back with a
    null-safe join (a NULL group is one group).
    """
    keys = rows.select(*group, *order).distinct()
    ranked = grouped_ordinal(keys, group, [F.col(c).desc() for c in order], name)
    ranked = ranked.withColumn(name, F.col(name).cast("int"))
    renamed = ranked.select(*[F.col(c).alias(f"_k_{c}") for c in group + order], name)
    cond = [rows[c].eqNullSafe(renamed[f"_k_{c}"]) for c in group + order]
    return rows.join(renamed, cond, "inner").drop(*[f"_k_{c}" for c in group + order])


def student_term_totals(marks: DataFrame, students: DataFrame) -> DataFrame:
    """Per student and term: total, mean percentage and both dense ranks.

    The average is the mean of per-mark percentages (not total over total),
    rounded half away from zero to two places before ranking.
    """
    st = students.select(F.col("id").alias("_stu"), "class_id")
    m = marks.join(st, marks["student_id"] == st["_stu"], "inner")
    totals = (m.groupBy("student_id", "class_id", "term")
              .agg(F.sum("score").cast(T.DecimalType(12, 2)).alias("total_score"),
                   mean_percentage().alias("average_score")))
    totals = materialize(totals, "term_totals")  # read for each rank and for the result
    # Both ranks come from one table of distinct keys (bounded by the value
    # domain, not by the number of students), numbered without a window over
    # a whole class or term, then joined back to the per-student rows.
    order = [F.col("total_score").desc(), F.col("average_score").desc()]
    keys = totals.select("class_id", "term", "total_score", "average_score").distinct()
    in_class = grouped_ordinal(keys, ["class_id", "term"], order, "position_in_class")
    in_term = grouped_ordinal(keys.select("term", "total_score", "average_score").distinct(),
                              ["term"], order, "overall_position")
    ranked = (totals
              .join(in_class, [totals[c].eqNullSafe(in_class[c]) for c in
                               ("class_id", "term", "total_score", "average_score")], "inner")
              .select(totals["*"], F.col("position_in_class").cast("int"))
              .join(in_term, ["term", "total_score", "average_score"], "inner")
              .select("student_id", "class_id", "term", "total_score", "average_score",
                      "position_in_class", F.col("overall_position").cast("int")))
    return ranked


def _names(totals: DataFrame, students: DataFrame, classes: DataFrame) -> DataFrame:
    st = students.select(F.col("id").alias("_stu"), "full_name", "admission_number")
    c = classes.select(F.col("id").alias("_cid"), F.col("name").alias("class_name"))
    return (totals.join(st, totals["student_id"] == st["_stu"], "inner")
            .join(c, totals["class_id"] == c["_cid"], "left")
            .drop("_stu", "_cid"))


def term_merit_list(totals: DataFrame, students: DataFrame, classes: DataFrame) -> DataFrame:
    """Class merit list per term with names and the dense-ranked position."""
    return (_names(totals, students, classes)
            .select("student_id", "class_id", "full_name", "admission_number", "class_name",
                    "term", "total_score", "average_score",
                    F.col("position_in_class").alias("position")))


def overall_position(totals: DataFrame) -> DataFrame:
    return totals.select("student_id", "term", "total_score", "average_score", "overall_position")


def overall_merit_list(totals: DataFrame, students: DataFrame, classes: DataFrame) -> DataFrame:
    """Per student: the plain mean of the (already rounded) term averages, rounded
    again; best first, ties by student id."""
    per = (totals.groupBy("student_id")
           .agg(round2(F.avg("average_score")).alias("average_score")))
    st = students.select(F.col("id").alias("_stu"), "full_name", "class_id")
    c = classes.select(F.col("id").alias("_cid"), F.col("name").alias("class_name"))
    return (per.join(st, per["student_id"] == st["_stu"], "inner")
            .join(c, F.col("class_id") == c["_cid"], "left")
            .select("student_id", "full_name", "class_name", "average_score")
            .orderBy(F.col("average_score").desc(), F.col("student_id")))


def subject_performance(marks: DataFrame, subjects: DataFrame, students: DataFrame) -> DataFrame:
    """Mean percentage per subject, current class and term."""
    am = academic_marks(marks, subjects)
    st = students.select(F.col("id").alias("_stu"), "class_id")
    return (am.join(st, am["student_id"] == st["_stu"], "inner")
            .groupBy("subject_id", "subject_name", "class_id", "term")
            .agg(F.count("*").alias("mark_count"),
                 mean_percentage().alias("average_score"))
            .select("subject_id", "subject_name", "class_id", "term", "mark_count",
                    "average_score"))


def report_card(totals: DataFrame, marks: DataFrame, subjects: DataFrame,
                students: DataFrame, classes: DataFrame) -> DataFrame:
    """Per student and term: subject marks, totals and both ranks in one record."""
    am = academic_marks(marks, subjects)
    pct = round2(percentage_fine(), precision=7)
    lines = (am.groupBy(F.col("student_id").alias("_stu"), F.col("term").alias("_term"))
             .agg(F.sort_array(F.collect_list(F.struct(
                 "subject_name", "subject_id", "score", "max_score", pct.alias("percentage"))))
                 .alias("_lines")))
    lines = lines.select("_stu", "_term", F.transform("_lines", lambda x: F.struct(
        x["subject_id"].alias("subject_id"), x["subject_name"].alias("subject_name"),
        x["score"].alias("score"), x["max_score"].alias("max_score"),
        x["percentage"].alias("percentage"))).alias("subjects"))
    named = _names(totals, students, classes)
    return (named.join(lines, (named["student_id"] == lines["_stu"])
                       & (named["term"] == lines["_term"]), "left")
            .select("student_id", "term", "full_name", "admission_number", "class_name",
                    "subjects", "total_score", "average_score", "position_in_class",
                    "overall_position"))


def class_report(merit: DataFrame, performance: DataFrame) -> DataFrame:
    """Per class and term: the merit list and the subject averages in one record."""
    m = (merit.groupBy("class_id", "term")
         .agg(F.first("class_name", ignorenulls=True).alias("class_name"),
              F.count("*").alias("student_count"),
              F.sort_array(F.collect_list(F.struct(
                  "position", "student_id", "full_name", "total_score", "average_score")))
              .alias("_merit")))
    m = m.select("class_id", "class_name", "term", "student_count",
                 F.transform("_merit", lambda x: F.struct(
                     x["student_id"].alias("student_id"), x["full_name"].alias("full_name"),
                     x["total_score"].alias("total_score"),
                     x["average_score"].alias("average_score"),
                     x["position"].alias("position"))).alias("merit"))
    s = (performance.groupBy(F.col("class_id").alias("_cid"), F.col("term").alias("_term"))
         .agg(F.sort_array(F.collect_list(F.struct("subject_name", "subject_id",
                                                   "average_score"))).alias("_subj")))
    s = s.select("_cid", "_term", F.transform("_subj", lambda x: F.struct(
        x["subject_id"].alias("subject_id"), x["subject_name"].alias("subject_name"),
        x["average_score"].alias("average_score"))).alias("subjects"))
    return (m.join(s, m["class_id"].eqNullSafe(s["_cid"]) & (m["term"] == s["_term"]), "left")
            .select("class_id", "class_name", "term", "student_count", "merit", "subjects"))


# Cross-check SQL (DuckDB dialect). Percentages are integer units of 10^-9 and
# means are rounded with integer arithmetic, so no step passes through a double.
_PCT9 = percentage_fine_sql("m.score", "m.max_score")

ACADEMIC_MARKS_SQL = """
SELECT m.id, m.student_id, m.subject_id, s.name AS subject_name, m.term, m.score, m.max_score
FROM marks m JOIN subjects s ON s.id = m.subject_id
"""

TERM_TOTALS_CTE = f"""
WITH tm AS (
  SELECT m.student_id, s.class_id, m.term, m.score, {_PCT9} AS pct9
  FROM marks m JOIN students s ON s.id = m.student_id
),
t0 AS (
  SELECT student_id, class_id, term, CAST(sum(score) AS DECIMAL(12,2)) AS total_score,
         CAST({mean_units_to_cents_sql("sum(pct9)", "count(pct9)")} AS DECIMAL(5,2))
           AS average_score
  FROM tm GROUP BY student_id, class_id, term
),
tt AS (
  SELECT *,
    CAST(dense_rank() OVER (PARTITION BY class_id, term
                            ORDER BY total_score DESC, average_score DESC) AS INTEGER)
      AS position_in_class,
    CAST(dense_rank() OVER (PARTITION BY term
                            ORDER BY total_score DESC, average_score DESC) AS INTEGER)
      AS overall_position
  FROM t0
)
"""

STUDENT_TERM_TOTALS_SQL = TERM_TOTALS_CTE + """
SELECT student_id, class_id, term, total_score, average_score, position_in_class,
       overall_position FROM tt
"""

TERM_MERIT_LIST_SQL = TERM_TOTALS_CTE + """
SELECT tt.student_id, tt.class_id, s.full_name, s.admission_number, c.name AS class_name,
       tt.term, tt.total_score, tt.average_score, tt.position_in_class AS position
FROM tt JOIN students s ON s.id = tt.student_id LEFT JOIN classes c ON c.id = tt.class_id
"""

OVERALL_POSITION_SQL = TERM_TOTALS_CTE + """
SELECT student_id, term, total_score, average_score, overall_position FROM tt
"""

OVERALL_MERIT_LIST_SQL = TERM_TOTALS_CTE + f"""
SELECT tt.student_id, s.full_name, c.name AS class_name,
       CAST({mean_units_to_cents_sql("sum(CAST(tt.average_score * 100 AS HUGEINT))",
                                      "count(*)", unit_digits=2)} AS DECIMAL(5,2))
         AS average_score
FROM tt JOIN students s ON s.id = tt.student_id LEFT JOIN classes c ON c.id = s.class_id
GROUP BY tt.student_id, s.full_name, c.name
ORDER BY average_score DESC, tt.student_id
"""

SUBJECT_PERFORMANCE_SQL = f"""
SELECT m.subject_id, sub.name AS subject_name, s.class_id, m.term, count(*) AS mark_count,
       CAST({mean_units_to_cents_sql(f"sum({_PCT9})", f"count({_PCT9})")} AS DECIMAL(5,2))
         AS average_score
FROM marks m JOIN subjects sub ON sub.id = m.subject_id JOIN students s ON s.id = m.student_id
GROUP BY m.subject_id, sub.name, s.class_id, m.term
"""

REPORT_CARD_SQL = TERM_TOTALS_CTE + f""",
lines AS (
  SELECT m.student_id, m.term,
         list({{'subject_id': m.subject_id, 'subject_name': sub.name, 'score': m.score,
                'max_score': m.max_score,
                'percentage': CAST({mean_units_to_cents_sql(_PCT9, "1")} AS DECIMAL(7,2))}}
              ORDER BY sub.name, m.subject_id) AS subjects
  FROM marks m JOIN subjects sub ON sub.id = m.subject_id
  GROUP BY m.student_id, m.term
)
SELECT tt.student_id, tt.term, s.full_name, s.admission_number, c.name AS class_name,
       lines.subjects, tt.total_score, tt.average_score, tt.position_in_class,
       tt.overall_position
FROM tt JOIN students s ON s.id = tt.student_id
LEFT JOIN classes c ON c.id = tt.class_id
LEFT JOIN lines ON lines.student_id = tt.student_id AND lines.term = tt.term
"""

CLASS_REPORT_SQL = TERM_TOTALS_CTE + f""",
merit AS (
  SELECT tt.class_id, any_value(c.name) AS class_name, tt.term, count(*) AS student_count,
         list({{'student_id': tt.student_id, 'full_name': s.full_name,
                'total_score': tt.total_score, 'average_score': tt.average_score,
                'position': tt.position_in_class}}
              ORDER BY tt.position_in_class, tt.student_id) AS merit
  FROM tt JOIN students s ON s.id = tt.student_id LEFT JOIN classes c ON c.id = tt.class_id
  GROUP BY tt.class_id, tt.term
),
sp AS ({SUBJECT_PERFORMANCE_SQL}),
subj AS (
  SELECT class_id, term,
         list({{'subject_id': subject_id, 'subject_name': subject_name,
                'average_score': average_score}} ORDER BY subject_name, subject_id) AS subjects
  FROM sp GROUP BY class_id, term
)
SELECT merit.class_id, merit.class_name, merit.term, merit.student_count, merit.merit,
       subj.subjects
FROM merit LEFT JOIN subj
  ON subj.class_id IS NOT DISTINCT FROM merit.class_id AND subj.term = merit.term
"""
