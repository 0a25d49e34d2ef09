"""Writers for day-partitioned tables and file exports.

Tables are Parquet folders partitioned by a date column. A write replaces
only the partitions present in the written frame (dynamic partition
overwrite) and the days it is said to cover, so rerunning a day leaves exactly
one copy of it, or none if it has no rows any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: str = "event_date") -> None:
    """Create an empty partitioned Parquet table at ``path`` if none exists."""
    if path_exists(spark, path):
        return
    (spark.createDataFrame([], schema).write.mode("ignore")
          .partitionBy(partition_by).parquet(path))


def _partition_files(spark: SparkSession, path: str, partition_by: str, days: Iterable) -> dict[str, set[str]]:
    """File names in the folder of each of the days that has one."""
    found = {}
    for day in days:
        folder = f"{path}/{partition_by}={day}"
        fs, p = _fs_path(spark, folder)
        if fs.exists(p):
            found[folder] = {f.getPath().getName() for f in fs.listStatus(p)}
    return found


def overwrite_partitions(df: DataFrame, path: str, partition_by: str = "event_date",
                         days: Iterable = ()) -> None:
    """Write ``df`` into the table at ``path``, replacing the partitions it
    contains and emptying those of ``days`` that it has no rows for.

    Every write gives its files new names, so a partition of ``days`` with the
    same files as before was not written; an empty file takes their place.

    A rebalance on the partition column clusters each day into few files,
    and adaptive execution splits any day too large for one task, so a
    heavy day is written by several tasks instead of one.
    """
    spark, days = df.sparkSession, list(days)
    before = _partition_files(spark, path, partition_by, days)
    (df.hint("rebalance", partition_by)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by)
       .parquet(path))
    after = _partition_files(spark, path, partition_by, days)
    nothing = spark.createDataFrame([], df.drop(partition_by).schema)
    for folder, files in before.items():
        if after.get(folder) == files:
            nothing.write.mode("overwrite").parquet(folder)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table under its declared schema (partition column
    included); filters on the partition column prune folders."""
    return spark.read.schema(schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one CSV file named ``path``, with a header and no index column.

    One task writes the rows in their order, whatever their number, into a
    folder of its own; the finished file then takes its name, in place of an
    earlier export of the same name.
    """
    spark = df.sparkSession
    parts = f"{path}-{uuid.uuid4().hex}"
    df.coalesce(1).write.option("header", True).csv(parts)
    fs, folder = _fs_path(spark, parts)
    part = next(f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-"))
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part, fs, _fs_path(spark, path)[1], True, True, conf)
    fs.delete(folder, True)
    return path


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return it read back.

    Used for results a job keeps (per-iteration p-values, side tables): the
    later steps read the stored rows instead of recomputing the lineage, and
    a lost executor costs a re-read rather than a rerun.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
