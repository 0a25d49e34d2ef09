"""Intermediate results written to the cluster's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedpulse.session import scratch_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet and read it back.

    The copy cuts the lineage and outlives any executor, is computed once
    however often it is read, and its file sizes let the planner pick joins.
    """
    spark = frame.sparkSession
    path = scratch_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
