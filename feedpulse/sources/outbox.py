"""The report outbox: what a job hands to the channel that sends messages.

Reports and alerts are written as JSON lines into a folder per job and run
(report day or evaluation time); a sender outside Spark posts them. Writing
a run again replaces that run's folder, so a retried job never sends twice.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame


def _slug(value) -> str:
    return re.sub(r"[^0-9A-Za-z_-]+", "_", str(value)).strip("_")


def deliver(df: DataFrame, outbox: str, job: str, run) -> DataFrame:
    """Write ``df`` (a report's rows, text included) to the outbox folder of
    ``job`` for ``run``; one small file per run.

    Returns the delivered rows read back, so that a report is computed once
    and what its caller sees is what was sent.
    """
    target = os.path.join(outbox, f"job={_slug(job)}", f"run={_slug(run)}")
    df.coalesce(1).write.mode("overwrite").json(target)
    return df.sparkSession.read.schema(df.schema).json(target)
