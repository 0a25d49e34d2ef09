"""Declared schemas of the event logs and reference tables, and their readers.

Every reader applies the declared schema instead of inferring one, and
checks that the files carry each declared column: with a declared schema
Spark would otherwise fill a missing column with nulls silently.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_ATTRIBUTES = [
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
]

FEED_ACTIONS = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    *USER_ATTRIBUTES,
])

MESSAGE_ACTIONS = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    *USER_ATTRIBUTES,
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

EXPERIMENTS = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("control_group", T.IntegerType()),
    T.StructField("treatment_group", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

ACQUISITIONS = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("channel", T.StringType()),
])

SCHEMAS = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "posts": POSTS,
    "campaigns": CAMPAIGNS,
    "experiments": EXPERIMENTS,
    "acquisitions": ACQUISITIONS,
}

# Physical types a declared type may be read from.
_COMPATIBLE = {
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
    T.LongType: (T.LongType, T.IntegerType),
    T.IntegerType: (T.IntegerType,),
    T.StringType: (T.StringType,),
    T.DateType: (T.DateType,),
}


class SchemaMismatch(ValueError):
    """The files lack a declared column or store it with another type."""


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail when ``found`` misses a declared column or has an unreadable type."""
    by_name = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in by_name]
    if missing:
        raise SchemaMismatch(f"{what}: missing column(s) {missing}")
    for f in declared.fields:
        allowed = _COMPATIBLE.get(type(f.dataType), (type(f.dataType),))
        if not isinstance(by_name[f.name], allowed):
            raise SchemaMismatch(
                f"{what}: column {f.name} is {by_name[f.name].simpleString()},"
                f" expected {f.dataType.simpleString()}")


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               what: str | None = None, validate: bool = True,
               path_glob: str | None = None) -> DataFrame:
    """Read Parquet files at ``path`` under ``schema``.

    The footer check reads file metadata only; the scan itself keeps column
    pruning and filter pushdown because the schema is declared.
    """
    reader = spark.read
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if validate:
        check_schema(reader.parquet(path).schema, schema, what or path)
    return reader.schema(schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass
class Tables:
    """The tables of one data folder, read lazily under their schemas."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(
                self.spark, self.location(name), SCHEMAS[name], name)
        return self._cache[name]

    def location(self, name: str) -> str:
        """``<name>.parquet`` in the folder, or a day-partitioned ``<name>``
        folder as the ingestion jobs write it."""
        from feedpulse.sources.sinks import path_exists
        path = table_path(self.folder, name)
        alt = f"{self.folder.rstrip('/')}/{name}"
        if not path_exists(self.spark, path) and path_exists(self.spark, alt):
            return alt
        return path

    @property
    def feed(self) -> DataFrame:
        return self.get("feed_actions")

    @property
    def messages(self) -> DataFrame:
        return self.get("message_actions")

    @property
    def posts(self) -> DataFrame:
        return self.get("posts")

    @property
    def campaigns(self) -> DataFrame:
        return self.get("campaigns")

    @property
    def experiments(self) -> DataFrame:
        return self.get("experiments")

    @property
    def acquisitions(self) -> DataFrame:
        return self.get("acquisitions")


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Bind the tables of ``folder``; nothing is read until a plan runs."""
    return Tables(spark, folder)
