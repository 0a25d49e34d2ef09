"""Durable per-day state of a stream, read and merged day by day.

``<path>/<day>=D/part=batch-N`` holds what micro-batch N brought for a day, and
``<path>/<day>=D/part=upto-N`` everything up to that batch. A batch lists and reads
the folders of its own days only, so its cost doesn't grow with the length of
the history or with the number of batches before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.sources.sinks import _fs_path


@dataclass
class DayState:
    """Rows of ``schema``, which includes the date column ``day``.

    ``merge`` combines rows of several batches without changing what they add
    up to. Once a day has ``merge_after`` folders since it was last merged, the
    batches before the current one are merged into one folder. A batch that
    runs again replaces its own rows, so nothing is added twice. Folders that a merge replaces are removed if this object
    wrote them; those of an earlier run stay, unread.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    day: str
    merge: Callable[[DataFrame], DataFrame]
    merge_after: int = 16
    _written: set[str] = field(default_factory=set)

    def __post_init__(self) -> None:
        fs, by_batch = _fs_path(self.spark, f"{self.path}/batch_id=*")
        if fs.globStatus(by_batch):
            raise ValueError(f"{self.path} holds state in an older layout, by batch; start the stream in a new folder")

    def add(self, rows: DataFrame, batch_id: int) -> list[dt.date]:
        """Store a batch's rows and return their days; rows without a day are left out.

        ``rows`` are read twice, so they should be persisted.
        """
        days = [r[0] for r in rows.where(F.col(self.day).isNotNull()).select(self.day).distinct().collect()]
        self._compact(days, batch_id)
        self._write(rows.where(F.col(self.day).isNotNull()), f"batch-{batch_id}", days)
        return days

    def read(self, days: Iterable[dt.date], batch_id: int) -> DataFrame:
        """Everything that batches up to ``batch_id`` brought for the given days."""
        return self._load([folder for day in days for folder in self._current(day, batch_id)])

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders) \
            .select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame, part: str, days: list[dt.date]) -> None:
        (rows.select(*self.schema.fieldNames()).withColumn("part", F.lit(part)).hint("rebalance", self.day)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.day, "part").parquet(self.path))
        self._written.update(f"{self._folder(day)}/part={part}" for day in days)

    def _folder(self, day: dt.date) -> str:
        return f"{self.path}/{self.day}={day}"

    def _current(self, day: dt.date, batch_id: int) -> list[str]:
        """The day's last merged folder, and those of later batches up to ``batch_id``."""
        fs, folder = _fs_path(self.spark, self._folder(day))
        names = [f.getPath().getName().removeprefix("part=") for f in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = {kind: sorted(n for n in (int(name.removeprefix(kind)) for name in names if name.startswith(kind)) if n <= batch_id)
                   for kind in ("upto-", "batch-")}
        merged = numbers["upto-"][-1:]
        later = [n for n in numbers["batch-"] if not merged or n > merged[0]]
        return [f"{self._folder(day)}/part=upto-{n}" for n in merged] + [f"{self._folder(day)}/part=batch-{n}" for n in later]

    def _compact(self, days: list[dt.date], batch_id: int) -> None:
        """Merge what batches before ``batch_id``, all of them complete, left for days with many folders."""
        held = {day: self._current(day, batch_id - 1) for day in days}
        full = {day: folders for day, folders in held.items() if len(folders) >= self.merge_after}
        if not full:
            return
        replaced = [folder for folders in full.values() for folder in folders]
        self._write(self.merge(self._load(replaced)), f"upto-{batch_id - 1}", list(full))
        for folder in self._written.intersection(replaced):
            fs, old = _fs_path(self.spark, folder)
            fs.delete(old, True)
            self._written.discard(folder)
