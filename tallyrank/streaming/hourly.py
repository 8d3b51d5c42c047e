"""The hourly roll-up of wagers, computed incrementally as wagers arrive.

Deliveries are read as a stream of Parquet files in arrival order. Rows equal
in wager id and UTC bet time are deliveries of one wager, and the earliest
gives its values. A wager counts toward its hour if that delivery arrived at
most ``lateness_hours`` after the hour ended. This depends on the delivery's
own ``loaded_at``, so micro-batches may be cut anywhere.

Two windowed aggregations follow each other under one watermark on the bet
time: the first finds each wager's earliest delivery, the second sums the
wagers by hour, user and game. When the watermark passes an hour, the hour is
finished: its sums go to the sink once, and its state is dropped. Bet times
never follow arrival, so no delivery that is in time comes after that. A source
without play doesn't move the watermark; ``heartbeat`` makes rows that do.

Wagers that came too late go to a side output by a query of its own, which
looks up in the source whether a late delivery only repeats a counted wager.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrank.functions.keys import norm_account
from tallyrank.functions.timecols import hour_end, shift_hours, to_utc, ts_lit

WAGER_SCHEMA = ("wager_id bigint, provider_id int, site_id int, account string, game_id int, "
                "bet_time timestamp_ntz, stake decimal(18,2), payout decimal(18,2), loaded_at timestamp_ntz")
ROLLUP_SCHEMA = "hour_end timestamp_ntz, site_id int, account string, game_id int, stake_sum decimal(18,2), bet_count bigint"
LATE_SCHEMA = ("wager_id bigint, bet_time_utc timestamp_ntz, loaded_at timestamp_ntz, provider_id int, site_id int, "
               "account string, game_id int, stake decimal(18,2)")
WAGER = ["wager_id", "bet_time_utc"]
VALUES = ["loaded_at", "provider_id", "site_id", "account", "game_id", "stake"]


def instant(ntz_col: str):
    """A zone-less UTC time as a TIMESTAMP instant, whatever the session zone;
    event-time watermarks need that type."""
    micros = F.timestamp_diff("MICROSECOND", ts_lit("1970-01-01 00:00:00"), F.col(ntz_col))
    return F.timestamp_micros(micros)


def judged_deliveries(deliveries: DataFrame, providers: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Deliveries of known providers with UTC bet time, hour end and an on-time flag."""
    rows = (deliveries.join(providers.select("provider_id", "utc_offset_hours"), "provider_id")
                      .withColumn("bet_time_utc", to_utc("bet_time", "utc_offset_hours"))
                      .withColumn("hour_end", hour_end("bet_time_utc"))
                      .withColumn("account", norm_account("account")))
    return rows.withColumn("on_time", F.col("loaded_at") <= shift_hours("hour_end", lateness_hours))


def finished_hours(deliveries: DataFrame, providers: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Streaming sums per hour, user and game; in append mode each hour comes out once, when it is finished."""
    rows = judged_deliveries(deliveries, providers, lateness_hours).filter("on_time")
    # a second more than the bound: a wager bet at this very moment must not close the hour that is still due
    rows = rows.withColumn("bet", instant("bet_time_utc")).withWatermark("bet", f"{lateness_hours} hours 1 second")
    wagers = rows.groupBy(F.window("bet", "1 hour").alias("hour"), *WAGER).agg(F.min(F.struct(*VALUES)).alias("first"))
    wagers = wagers.filter("first.game_id is not null").select(F.window_time("hour").alias("within"), "first.*")
    sums = (wagers.groupBy(F.window("within", "1 hour").alias("hour"), "site_id", "account", "game_id")
                  .agg(F.sum(F.coalesce("stake", F.lit(0).cast("decimal(18,2)"))).cast("decimal(18,2)").alias("stake_sum"),
                       F.count(F.lit(1)).alias("bet_count")))
    hours = (F.unix_seconds("hour.end") / 3600).cast("int")
    return sums.filter(F.col("stake_sum") > 0).select(shift_hours(ts_lit("1970-01-01"), hours).alias("hour_end"),
                                                      "site_id", "account", "game_id", "stake_sum", "bet_count")


def lost_wagers(batch: DataFrame, delivered: DataFrame, known: DataFrame, providers: DataFrame,
                lateness_hours: int = 2) -> DataFrame:
    """The wagers of ``batch`` whose earliest delivery was too late, as ``LATE_SCHEMA``.

    ``delivered`` is everything delivered so far. Of it only the rows that
    arrived in time for the hours in question are read. ``known`` are the late
    wagers found before.
    """
    late = (judged_deliveries(batch, providers, lateness_hours).filter(~F.col("on_time"))
            .groupBy(*WAGER, "hour_end").agg(F.min(F.struct(*VALUES)).alias("first")))
    low, high = late.select(F.min("hour_end"), F.max("hour_end")).first()
    if low is None:
        return known.limit(0)
    arrived = delivered.filter((F.col("loaded_at") >= shift_hours(ts_lit(low), -1)) & (F.col("loaded_at") <= shift_hours(ts_lit(high), lateness_hours)))
    counted = judged_deliveries(arrived, providers, lateness_hours).filter("on_time").select(*WAGER)
    lost = late.join(counted, WAGER, "left_anti").join(known.select(*WAGER), WAGER, "left_anti")
    return lost.filter("first.game_id is not null").select(*WAGER, *[f"first.{c}" for c in VALUES])


def heartbeat(providers: DataFrame, at) -> DataFrame:
    """A delivery without a game, bet and loaded at the UTC time ``at``: it counts for nothing, but lets earlier hours finish."""
    values = {"wager_id": F.lit(-1), "provider_id": F.col("provider_id"), "bet_time": shift_hours(ts_lit(at), F.col("utc_offset_hours")), "loaded_at": ts_lit(at)}
    fields = [f.split() for f in WAGER_SCHEMA.replace("(18,2)", "(18;2)").split(", ")]
    return providers.orderBy("provider_id").limit(1).select(*[values.get(name, F.lit(None)).cast(kind.replace(";", ",")).alias(name) for name, kind in fields])


def start_hourly_rollup(spark: SparkSession, source: str, providers: DataFrame, sink: str, checkpoint: str,
                        lateness_hours: int = 2, files_per_trigger: int | None = None,
                        available_now: bool = True, every: str = "1 minute", late_every: str = "1 hour") -> list[StreamingQuery]:
    """Start the roll-up and its side output of late wagers over ``source``.

    ``sink`` receives ``hours/`` (finished hours, partitioned by date) and
    ``late/`` (wagers that came too late, a folder for each batch, which a
    retried batch writes anew); ``checkpoint`` holds both queries' offsets and
    state. With ``available_now`` the queries process what has arrived and
    stop. ``files_per_trigger`` must not be less than the files that arrive
    together, since only whole arrivals are in order.
    """
    reader = spark.readStream.schema(WAGER_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    late = os.path.join(sink, "late")
    spark.createDataFrame([], LATE_SCHEMA).write.mode("ignore").parquet(os.path.join(late, "batch_id=-1"))

    def write_late(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        known = own.read.schema(f"{LATE_SCHEMA}, batch_id bigint").parquet(late).filter(F.col("batch_id") < batch_id).drop("batch_id")
        lost = lost_wagers(batch, own.read.schema(WAGER_SCHEMA).parquet(source), known, providers, lateness_hours)
        lost.write.mode("overwrite").parquet(os.path.join(late, f"batch_id={batch_id}"))

    trigger = lambda every: {"availableNow": True} if available_now else {"processingTime": every}
    hours = (finished_hours(stream, providers, lateness_hours).withColumn("hour_date", F.to_date("hour_end"))
             .writeStream.outputMode("append").format("parquet").partitionBy("hour_date")
             .option("path", os.path.join(sink, "hours")).option("checkpointLocation", os.path.join(checkpoint, "hours"))
             .trigger(**trigger(every)).start())
    lost = (stream.writeStream.foreachBatch(write_late).option("checkpointLocation", os.path.join(checkpoint, "late"))
            .trigger(**trigger(late_every)).start())
    return [hours, lost]


def read_hourly_rollup(spark: SparkSession, sink: str) -> DataFrame:
    """The finished hours."""
    return spark.read.schema(f"{ROLLUP_SCHEMA}, hour_date date").parquet(os.path.join(sink, "hours")).drop("hour_date")


def read_late_wagers(spark: SparkSession, sink: str) -> DataFrame:
    """The wagers that came too late to be counted, once each."""
    return spark.read.schema(f"{LATE_SCHEMA}, batch_id bigint").parquet(os.path.join(sink, "late")).drop("batch_id")
