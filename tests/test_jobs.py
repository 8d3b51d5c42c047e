"""Jobs whose output is not fixed row by row: tuning, model comparison and the
nightly neighbour job, checked by their laws."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from tallyrank.sources import sinks
from tallyrank.sources.tables import Tables


def test_personal_list_job_stops_while_loads_are_pending(spark):
    import pytest
    from tallyrank.plans import user_lists
    root = sinks.scratch_path(spark, "personal")
    with pytest.raises(TimeoutError):
        user_lists.publish_personal_lists(spark, data_dir("sf0.001"), root, dt.datetime(2024, 3, 20), max_wait_s=0)
    statuses = [r["status"] for r in spark.read.parquet(f"{root}/run_log").collect()]
    assert statuses == ["Failed: timeout waiting for loads"]


def test_personal_lists_are_published_and_logged(spark, tmp_path):
    import os
    from tallyrank.plans import user_lists
    folder, root, run_at = tmp_path / "tables", str(tmp_path / "lists"), dt.datetime(2024, 3, 20)
    folder.mkdir()
    for name in os.listdir(data_dir("sf0.001")):
        if name != "load_status.parquet":
            (folder / name).symlink_to(os.path.join(data_dir("sf0.001"), name))
    t = Tables(spark, data_dir("sf0.001"))
    t.load_status.withColumn("status", F.lit("Success")).write.parquet(str(folder / "load_status.parquet"))
    for _ in range(2):
        n = user_lists.publish_personal_lists(spark, str(folder), root, run_at, max_wait_s=0)
    lists = spark.read.parquet(f"{root}/personal_lists_production")
    assert n == lists.count() == user_lists.personal_lists(spark, str(folder)).count() > 0
    assert {r[0] for r in lists.select("snapshot_ts").distinct().collect()} == {run_at}
    assert {r[0] for r in lists.select("bucket").distinct().collect()} <= set(range(20))
    assert [r["status"] for r in spark.read.parquet(f"{root}/run_log").collect()] == [f"Completed:{n}"] * 2
