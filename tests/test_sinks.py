"""Sinks: JSON export keeps NULL fields; snapshots are marked complete last."""

from __future__ import annotations

import glob
import json
import os

from cohort_analytics.session import new_run_dir
from cohort_analytics.sources.sinks import export_json, is_complete, publish_snapshot


def test_json_export_writes_nulls(spark):
    dest = new_run_dir(spark, "test_export")
    df = spark.createDataFrame([(1, "Ada", None), (2, None, "0711")],
                               "id long, full_name string, parent_phone string")
    export_json(df, dest)
    local = dest[len("file:"):] if dest.startswith("file:") else dest
    lines = [json.loads(line) for path in glob.glob(os.path.join(local, "*.json"))
             for line in open(path) if line.strip()]
    assert sorted(lines, key=lambda r: r["id"]) == [
        {"id": 1, "full_name": "Ada", "parent_phone": None},
        {"id": 2, "full_name": None, "parent_phone": "0711"}]


def test_snapshot_is_complete_only_after_publishing(spark):
    dest = new_run_dir(spark, "test_snapshot")
    assert not is_complete(spark, dest)
    out = publish_snapshot(spark, dest, {"a": spark.range(3), "b": spark.range(2)})
    assert is_complete(spark, dest)
    assert (out["a"].count(), out["b"].count()) == (3, 2)
