"""Declared schemas of the platform's tables and a strict reader.

Every table is read from ``<root>/<name>.parquet``. The stored schema must
carry each declared column with the declared type; otherwise the read fails
with ``SchemaMismatch`` instead of silently producing nulls. Only the declared
columns are selected, so later projections prune the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


SCHEMAS: dict[str, str] = {
    "wagers": "wager_id bigint, provider_id int, site_id int, account string, game_id int, "
              "bet_time timestamp_ntz, stake decimal(18,2), payout decimal(18,2), loaded_at timestamp_ntz",
    "hourly_activity": "hour_end timestamp_ntz, site_id int, account string, game_id int, "
                       "stake_sum decimal(18,2), bet_count bigint, source_shard string",
    "play_counts": "row_id bigint, snapshot date, site_code string, member_id bigint, category_id int, "
                   "provider_id int, game_code string, play_count bigint",
    "game_catalog": "game_id int, provider_id int, game_code string, game_name string, category string, "
                    "earning_ratio double, launched_on date",
    "providers": "provider_id int, provider_code string, category string, server string, database string, "
                 "source_table string, is_monthly boolean, utc_offset_hours int",
    "blocked_providers": "supplier_id int, provider_id int, supplier_code string, label string",
    "load_status": "load_id bigint, server string, provider_id int, load_hour timestamp_ntz, status string, "
                   "seconds double, updated_at timestamp_ntz",
    "featured_games": "feature_date date, game_id int",
    "item_neighbors": "snapshot_ts timestamp_ntz, game_id int, neighbor_id int, sim double",
    "run_log": "run_id bigint, job string, environment string, snapshot_ts timestamp_ntz, "
               "started_at timestamp_ntz, ended_at timestamp_ntz, status string",
    "list_snapshots": "environment string, snapshot date, provider_id int, game_code string, "
                      + ", ".join(f"top_{i} string" for i in range(1, 11)),
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one declared table from a folder of Parquet tables."""
    declared = schema_of(name)
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    check_schema(df.schema, declared, name)
    return df.select(*[f.name for f in declared.fields])


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).wagers``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._derived = {}

    def derived(self, key, build):
        """A frame derived from these tables, built once per key.

        Jobs keep intermediates they compute once (and write to the
        checkpoint folder) here, so a step asked for twice within one job
        reuses the first result.
        """
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
