"""Finished steps leave no shuffle files behind."""

import os
import time

from pyspark.sql import functions as F

from transitnet.session import CLEANUP_CONF, materialize
from transitnet.sources.versions import publish


def shuffle_files(spark) -> set[str]:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for top in manager.localDirsString() for _, _, names in os.walk(top) for name in names if name.startswith("shuffle_")}


def test_finished_steps_leave_no_shuffle_files(spark, out_dir):
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP_CONF)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert sorted(materialize(counts).collect()) == sorted(publish(counts, f"{out_dir}/counts").collect())
    # Files are removed in the background.
    until = time.monotonic() + 20
    while not shuffle_files(spark) <= before and time.monotonic() < until:
        time.sleep(0.1)
    assert shuffle_files(spark) <= before
    assert spark.conf.get(CLEANUP_CONF) == setting
