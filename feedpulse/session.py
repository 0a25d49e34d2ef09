"""Spark session defaults and the shared scratch location."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for the event timestamps,
# adaptive execution (runtime coalescing, skew-join splitting, broadcast
# conversion from measured sizes) and Arrow for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "feedpulse",
                conf: dict | None = None) -> SparkSession:
    """Return a session with the package defaults applied.

    On a cluster the master and resources come from spark-submit; ``master``
    is only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the operators assume."""
    for key in ("spark.sql.session.timeZone",
                "spark.sql.sources.partitionOverwriteMode",
                "spark.sql.parquet.aggregatePushdown"):
        spark.conf.set(key, DEFAULT_CONF[key])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint directory.

    The location comes from ``spark.checkpoint.dir``. Only a local session
    without that setting gets a private temporary folder, which is then
    registered as its checkpoint directory.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = base.get() if base.isDefined() else None
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        base = tempfile.mkdtemp(prefix="feedpulse-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder under the cluster's shared checkpoint directory."""
    return f"{_shared_dir(spark)}/{name or 'run'}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, tables: Iterable[str], by_content: bool = True) -> str:
    """The folder of a job over the given tables, under the shared checkpoint directory.

    The same files give the same folder, so a job that stopped finds what it
    wrote; other tables, or the same ones written anew, give another one. A
    job that notices changes by itself keeps its folder with ``by_content``
    false, whatever is written to the tables.
    """
    state = hashlib.sha256()
    for table in tables:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.getFileStatus(path)
        version = f" {found.getLen()} {found.getModificationTime()}" if by_content else ""
        state.update(f"{found.getPath()}{version}\n".encode())
    return f"{_shared_dir(spark)}/{name}-{state.hexdigest()[:16]}"
