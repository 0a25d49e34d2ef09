"""Checks that columns of vectors need before anything is calculated with them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def finite(vector: Column) -> Column:
    """True for a vector whose entries are all finite numbers, false for a null."""
    held = F.forall(vector.cast("array<double>"),
                    lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(held, F.lit(False))
