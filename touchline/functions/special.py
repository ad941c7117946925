"""Distribution functions for p-values, evaluated inside Spark.

Spark ships Apache Commons Math; its regularised incomplete beta function
``I(x; a, b)`` gives the F and Student t tail probabilities.  The reflective
call throws on NULL, so every use is guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """``I(x; a, b)``; NULL when any argument is NULL."""
    call = F.call_function(
        "java_method", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double")).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call)


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F(d1, d2) > f)."""
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


def t_two_sided_from_r(r: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation r over n pairs (t test with n - 2 df).

    Equals ``I(1 - r^2; (n - 2)/2, 1/2)``, and 0 when |r| = 1.
    """
    df = n - 2
    return F.when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(
        regularized_beta(1.0 - r * r, df / 2.0, F.lit(0.5)))
