"""Disk that finished jobs give back."""

import time

from tallyrank.session import release_shuffles


def test_finished_shuffles_leave_the_disk(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files():
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    before = files()
    spark.range(1000).repartition(3).groupBy("id").count().collect()
    written = files() - before
    assert written
    for _ in range(20):
        release_shuffles(spark)
        if not written & files():
            break
        time.sleep(0.5)
    assert not written & files()
