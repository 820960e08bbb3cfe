"""What stored tables leave behind."""

import glob
import time

from pyspark.sql import functions as F

from sweepframe.llm.storage import REMOVE_SHUFFLES, stored


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for folder in disk.localDirsString() for f in glob.glob(f"{folder}/*/shuffle_*.data")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(REMOVE_SHUFFLES)
    table = stored(spark.range(10_000).groupBy((F.col("id") % 5000).alias("k")).count(), "counts")
    end = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < end:
        time.sleep(0.2)
    assert not left and table.count() == 5000
    assert spark.conf.get(REMOVE_SHUFFLES) == setting
