"""Publishing replaces a day instead of duplicating it; expiry drops whole
old date partitions and nothing when the retention is negative."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from tallyrank.plans import item_lists
from tallyrank.sources import sinks

DAY = dt.date


def rows(spark, day, n, env="production"):
    return spark.range(n).select(F.lit(env).alias("environment"), F.col("id").cast("int").alias("provider_id"),
                                 F.lit(day).cast("date").alias("snapshot"))


def test_publishing_a_day_twice_replaces_it(spark):
    table = f"{sinks.scratch_database(spark, 'test')}.lists"
    sinks.publish_to_table(rows(spark, DAY(2024, 3, 18), 3), table, ["snapshot"])
    sinks.publish_to_table(rows(spark, DAY(2024, 3, 19), 5), table, ["snapshot"])
    sinks.publish_to_table(rows(spark, DAY(2024, 3, 19), 4), table, ["snapshot"])
    counts = {r["snapshot"]: r["count"] for r in spark.table(table).groupBy("snapshot").count().collect()}
    assert counts == {DAY(2024, 3, 18): 3, DAY(2024, 3, 19): 4}


def test_a_day_published_again_is_replaced_as_a_whole(spark):
    table = f"{sinks.scratch_database(spark, 'test')}.lists"
    body = lambda n: rows(spark, DAY(2024, 3, 19), n).drop("snapshot")
    assert sinks.publish_day(body(3), table, DAY(2024, 3, 18)) == 3
    assert sinks.publish_day(body(5), table, DAY(2024, 3, 19)) == 5
    before = spark.table(table).inputFiles()
    assert sinks.publish_day(body(0), table, DAY(2024, 3, 19)) == 0
    assert spark.read.parquet(*before).count() == 8  # a query that began before the switch still finds its files
    assert {r["snapshot"]: r["count"] for r in spark.table(table).groupBy("snapshot").count().collect()} == {DAY(2024, 3, 18): 3}
    sinks.drop_old_partitions(spark, table, DAY(2024, 3, 20), 1)
    assert spark.table(table).count() == 0


def test_expiry_drops_old_partitions_only(spark):
    table = f"{sinks.scratch_database(spark, 'test')}.lists"
    for d in (17, 18, 19):
        sinks.publish_to_table(rows(spark, DAY(2024, 3, d), 2), table, ["snapshot"])
    assert sinks.drop_old_partitions(spark, table, DAY(2024, 3, 20), -1) == []
    assert spark.table(table).count() == 6
    sinks.drop_old_partitions(spark, table, DAY(2024, 3, 20), 2)
    left = sorted({r["snapshot"] for r in spark.table(table).collect()})
    assert left == [DAY(2024, 3, 19)]


def test_snapshot_folder_publish_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "neighbors")
    df = spark.range(7).select(F.col("id").alias("game_id"))
    assert sinks.publish_snapshot(df, path, DAY(2024, 3, 20), "snapshot_day") == 7
    sinks.publish_snapshot(df, path, DAY(2024, 3, 20), "snapshot_day")
    sinks.publish_snapshot(df.limit(2), path, DAY(2024, 3, 19), "snapshot_day")
    assert spark.read.parquet(path).count() == 9


def test_csv_reader_names_columns_by_position(spark, tmp_path):
    from tallyrank.sources.readers import read_csv
    path = tmp_path / "report.csv"
    path.write_text("Member ID,Game,Amount\n7,30417,1.50\n8,30418,2.25\n")
    df = read_csv(spark, str(path), "member_id bigint, game_id int, amount double")
    assert df.columns == ["member_id", "game_id", "amount"]
    assert sorted(tuple(r) for r in df.collect()) == [(7, 30417, 1.5), (8, 30418, 2.25)]


def test_a_rerun_without_rows_empties_its_day(spark, tmp_path):
    path = str(tmp_path / "lists")
    df = spark.range(3)
    for day in (18, 19):
        assert sinks.publish_snapshot(df, path, DAY(2024, 3, day)) == 3
    assert sinks.publish_snapshot(df.where("id < 0"), path, DAY(2024, 3, 19)) == 0
    assert {r["snapshot"] for r in spark.read.parquet(path).collect()} == {DAY(2024, 3, 18)}


def test_item_lists_are_published_and_logged(spark, tmp_path):
    database, log = sinks.scratch_database(spark, "test"), str(tmp_path / "log")
    n = item_lists.publish_similar_item_lists(spark, data_dir("sf0.001"), database, log, "staging", DAY(2024, 3, 20))
    assert n == spark.table(f"{database}.item_lists_staging").count() > 0
    assert [r["status"] for r in spark.read.parquet(log).collect()] == [f"Completed:{n}"]
