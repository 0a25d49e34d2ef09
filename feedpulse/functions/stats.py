"""Test statistics and p-values as JVM column expressions.

Spark SQL has no Student-t or normal tail function, but it ships Apache
Commons Math; ``try_reflect`` calls its special functions row by row inside
the JVM, so no test needs Python. ``reflect`` returns text and is marked
non-deterministic, so results are cast and computed after any aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularized incomplete beta function."""
    return F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"),
                         x.cast("double"), a.cast("double"), b.cast("double")).cast("double")


def erfc(x: Column) -> Column:
    """Complementary error function."""
    return F.try_reflect(F.lit(_ERF), F.lit("erfc"), x.cast("double")).cast("double")


def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    return regularized_beta(df / (df + t * t), df / F.lit(2.0), F.lit(0.5))


def normal_two_sided(z: Column) -> Column:
    """Two-sided normal tail of a non-negative z, capped at 1."""
    return F.least(F.lit(1.0), erfc(z / F.lit(math.sqrt(2.0))))


def welch_aggregates(value: Column, is_control: Column, is_treatment: Column) -> list[Column]:
    """Per-arm count, mean and sample variance in one aggregation pass.

    Null values are skipped, as are rows of neither arm.
    """
    v = value.cast("double")
    c = F.when(is_control, v)
    t = F.when(is_treatment, v)
    return [
        F.count(c).alias("n_control"),
        F.count(t).alias("n_treatment"),
        F.avg(c).alias("mean_control"),
        F.avg(t).alias("mean_treatment"),
        F.var_samp(c).alias("_var_control"),
        F.var_samp(t).alias("_var_treatment"),
    ]


def welch_columns() -> list[Column]:
    """t, df and p from the columns made by :func:`welch_aggregates`.

    Control minus treatment. All three are null when an arm has fewer than
    two values or both sample variances are zero.
    """
    n1, n2 = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    e1 = F.col("_var_control") / n1
    e2 = F.col("_var_treatment") / n2
    ok = (F.col("n_control") >= 2) & (F.col("n_treatment") >= 2) & ((e1 + e2) > 0)
    t = F.when(ok, (F.col("mean_control") - F.col("mean_treatment")) / F.sqrt(e1 + e2))
    df = F.when(ok, (e1 + e2) * (e1 + e2)
                / (e1 * e1 / (n1 - 1) + e2 * e2 / (n2 - 1)))
    return [t.alias("t"), df.alias("df")]


def welch_p() -> Column:
    """Two-sided p-value from the ``t`` and ``df`` columns."""
    return F.when(F.col("t").isNotNull(),
                  student_t_two_sided(F.col("t"), F.col("df"))).alias("p_value")
