"""Distribution tails evaluated on the JVM.

Spark SQL has no t or chi-square distribution function, but Spark ships
Apache Commons Math, whose regularised incomplete beta and gamma functions
give both tails. They are called with ``try_reflect`` so that a null or
invalid argument yields null instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"), a.cast("double"), b.cast("double")).cast(
        "double"
    )


def regularized_gamma_q(a: Column, x: Column) -> Column:
    return F.try_reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), a.cast("double"), x.cast("double")).cast("double")


def t_two_sided_pvalue(t: Column, dof: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom: I(dof/(dof+t^2); dof/2, 1/2)."""
    x = dof / (dof + t * t)
    return F.when(t.isNotNull() & dof.isNotNull() & (dof > 0), regularized_beta(x, dof / 2.0, F.lit(0.5)))


def chi2_upper_pvalue(stat: Column, dof: Column) -> Column:
    """P(X >= stat) for chi-square with ``dof`` degrees of freedom: Q(dof/2, stat/2)."""
    return F.when(stat.isNotNull() & (dof > 0), regularized_gamma_q(dof / 2.0, stat / 2.0))
