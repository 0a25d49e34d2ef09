"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` to every row of ``df``.

    ``one_row`` must hold exactly one row, such as an aggregate without
    grouping (a total, a date span, a range). It is broadcast, so this is a
    map-side projection of a constant, not a pairing of two tables.
    """
    return df.crossJoin(F.broadcast(one_row))


def join_same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on columns of the same names, where a null equals a null."""
    other = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(other, same).drop(*[f"_{k}" for k in keys])


def spread_groups(df: DataFrame, keys, groups: int | None = None) -> DataFrame:
    """Hash-partition ``df`` by the group keys of a grouped Python step into
    enough tasks for the groups to run in parallel.

    The inputs of such steps are small (a row per iteration, day or fold), so
    adaptive execution would merge them into one task and run every group in
    sequence; an explicit partition count keeps them apart. ``groups`` caps
    the count when the number of groups is known.
    """
    n = df.sparkSession.sparkContext.defaultParallelism * 2
    if groups is not None:
        n = max(1, min(n, groups))
    return df.repartition(n, *[F.col(k) if isinstance(k, str) else k for k in keys])


def tasks_for(rows: DataFrame, per_task: int = 500_000) -> int:
    """How many tasks share ``rows`` so that each gets about ``per_task`` of them.

    Grouping rows that are dealt over this many tasks takes the memory of one
    task's share, however long the history is.
    """
    return -(-rows.count() // per_task) or 1
