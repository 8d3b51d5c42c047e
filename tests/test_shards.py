"""Scans over one path per source and month. The facts are made up for the test."""

import datetime as dt

import pytest

from tallyrank.sources.shards import scan_shards, shard_names

SCHEMA = "hour_end timestamp_ntz, account string"
START, END = dt.datetime(2023, 12, 31, 22), dt.datetime(2024, 1, 1, 2)


def test_a_window_needs_the_shards_of_its_months():
    assert shard_names(7, True, START, END) == ["bet7_2312", "bet7_2401"]
    assert shard_names(7, True, START, dt.datetime(2024, 1, 1)) == ["bet7_2312"]
    assert shard_names(7, True, dt.datetime(2023, 11, 5), END) == ["bet7_2311", "bet7_2312", "bet7_2401"]
    assert shard_names(8, False, START, END) == ["bet8_all"]


def test_missing_shards_stop_the_job_or_are_reported(spark, tmp_path):
    for name, hours in (("bet7_2312", (22, 23)), ("bet8_all", (21, 24, 26, 27))):
        rows = [(dt.datetime(2023, 12, 31) + dt.timedelta(hours=h), f"{name} {h}") for h in hours]
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / name))
    sources = spark.createDataFrame([(7, True), (8, False)], "provider_id int, is_monthly boolean")
    with pytest.raises(FileNotFoundError, match="bet7_2401"):
        scan_shards(spark, str(tmp_path), sources, SCHEMA, START, END)
    rows, missing = scan_shards(spark, str(tmp_path), sources, SCHEMA, START, END, skip_missing=True)
    assert missing == ["bet7_2401"]
    assert sorted(r.account for r in rows.collect()) == ["bet7_2312 23", "bet8_all 24", "bet8_all 26"]
