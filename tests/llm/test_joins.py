"""Only tables within both limits are marked for a broadcast."""

from pyspark.sql import functions as F

from cohort_analytics.llm.joins import broadcast_if_small


def test_rows_and_bytes_are_limited(spark):
    ids = spark.range(1_000)
    wide = ids.withColumn("words", F.array_repeat(F.repeat(F.lit("x"), 100), 10))

    def marked(table):
        return "broadcast" in table._jdf.queryExecution().analyzed().toString()

    assert marked(broadcast_if_small(ids, 1_000)) and not marked(broadcast_if_small(ids, 999))
    assert marked(broadcast_if_small(wide, size=2_000_000)) and not marked(broadcast_if_small(wide, size=1_000_000))
    assert marked(broadcast_if_small(ids.limit(0)))
