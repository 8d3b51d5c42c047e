"""Dense integer indexes in sorted key order.

Distinct keys are range-partitioned and sorted, and the result is cut from its
lineage with a reliable checkpoint so that partition boundaries cannot change
if a task is recomputed. Each partition numbers its rows locally (Arrow
batches, no shuffle); the per-partition row counts, one number per partition,
give the offsets. No step pulls keys through one task or the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyrank.session import ensure_checkpoint_dir


def _number_rows(batches):
    pos = 0
    for batch in batches:
        n = batch.num_rows
        yield pa.RecordBatch.from_arrays(
            list(batch.columns) + [pa.array(np.arange(pos, pos + n, dtype=np.int64))],
            names=list(batch.schema.names) + ["_local"])
        pos += n


def dense_index(df: DataFrame, key_cols, index_col: str, base: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Distinct ``key_cols`` with a gap-free index starting at ``base``."""
    key_cols = list(key_cols)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = (df.select(*key_cols).distinct()
              .repartitionByRange(n, *key_cols)
              .sortWithinPartitions(*key_cols)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    schema = T.StructType(keys.schema.fields + [T.StructField("_local", T.LongType(), False)])
    numbered = keys.mapInArrow(_number_rows, schema)
    counts = {r["_pid"]: r["n"] for r in keys.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, run = [], base
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(run)
        run += counts.get(pid, 0)
    if not offsets:
        offsets = [base]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    return numbered.select(*key_cols, (offset + F.col("_local")).cast("int").alias(index_col))


def attach_index(df: DataFrame, key_cols, index_col: str, base: int = 0) -> DataFrame:
    """``df`` with the dense index of its ``key_cols`` joined on."""
    return df.join(dense_index(df, key_cols, index_col, base), list(key_cols), "inner")
