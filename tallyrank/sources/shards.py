"""Reading rolled-up provider shards.

Each provider delivers hourly facts into a shard named ``bet<provider>_<yyMM>``
for month-sharded sources or ``bet<provider>_all`` otherwise. A window that
crosses a month boundary needs both months' shards of a monthly provider.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.timecols import in_window
from tallyrank.operators.catalog import blocked_provider_ids

SHARD_PROVIDER = r"^bet([0-9]+)_"
SHARD_MONTH = r"_([0-9]{4})$"


def shard_provider(col: str = "source_shard") -> Column:
    return F.regexp_extract(F.col(col), SHARD_PROVIDER, 1).cast("int")


def shard_month(col: str = "source_shard") -> Column:
    m = F.regexp_extract(F.col(col), SHARD_MONTH, 1)
    return F.when(m != "", m)


def read_shards(facts: DataFrame, providers: DataFrame, blocked: DataFrame, start, end) -> DataFrame:
    """Fact rows of the window (start, end] from every shard of a known,
    unblocked provider, tagged with provider_id and shard month.

    Rows are kept as delivered, repeats included; merging partial rows of two
    shards is ``merge_shard_rollups``. The window filter reaches the scan, and
    on storage partitioned by shard the semi join on the small provider list
    prunes whole shards.
    """
    allowed = (providers.select("provider_id").distinct()
                        .join(blocked_provider_ids(blocked), "provider_id", "left_anti"))
    rows = (facts.filter(in_window("hour_end", start, end, "right"))
                 .withColumn("provider_id", shard_provider())
                 .join(allowed, "provider_id", "left_semi"))
    return rows.select("hour_end", "site_id", "account", "game_id", "stake_sum", "bet_count",
                       "source_shard", "provider_id", shard_month().alias("shard_month"))


def shard_names(provider_id: int, is_monthly: bool, start: dt.datetime, end: dt.datetime) -> list[str]:
    """The shards of a provider that hold hours of (start, end]."""
    if not is_monthly:
        return [f"bet{provider_id}_all"]
    last = end - dt.timedelta(hours=1)  # facts are stamped with the end of their hour
    months = range(start.year * 12 + start.month - 1, last.year * 12 + last.month)
    return [f"bet{provider_id}_{m // 12 % 100:02d}{m % 12 + 1:02d}" for m in months]


def scan_shards(spark: SparkSession, folder: str, sources: DataFrame, schema: str, start: dt.datetime, end: dt.datetime,
                skip_missing: bool = False) -> tuple[DataFrame, list[str]]:
    """Facts of the window (start, end] from one Parquet path per source and month, read in a single scan.

    ``sources`` has (provider_id, is_monthly), one row per source; its shards lie
    at ``folder/<shard>``. A shard that can't be read fails the job. With
    ``skip_missing`` it is left out, and its name is in the second result, for
    the run's report.
    """
    names = [name for p in sources.select("provider_id", "is_monthly").distinct().orderBy("provider_id").collect() for name in shard_names(*p, start, end)]
    found, missing = [], []
    for name in names:
        try:
            spark.read.schema(schema).parquet(f"{folder}/{name}")
            found.append(f"{folder}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(name)
    if missing and not skip_missing:
        raise FileNotFoundError("shards missing: " + ", ".join(missing))
    rows = spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
    return rows.filter(in_window("hour_end", start, end, "right")), missing
