"""P-value column expressions built on the Commons Math special functions bundled with Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, try_reflect, when

SIGNIFICANCE = 0.05
MIN_P_VALUE = 1e-9

# Above this many residual degrees of freedom, the beta function is less accurate than the
# chi-square approximation to the F distribution.
_LARGE_SAMPLE = 1e8


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    java_class = lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = [arg.cast("double") for arg in args]
    return try_reflect(java_class, lit(method_name), *double_args).cast("double")


def _zero_small_p_value(p_value: Column) -> Column:
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Compute the chi-square survival function. All p-values in this module are set to 0 below 1e-9."""
    return _zero_small_p_value(
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    )


def f_tail(statistic: Column, dof: Column, residual_dof: Column) -> Column:
    """Compute the survival function of the F distribution. Returns null for a null statistic."""
    beta_x = try_divide(residual_dof, residual_dof + dof * statistic)
    exact_p_value = _zero_small_p_value(
        _call_special_function(
            "Beta", "regularizedBeta", beta_x, residual_dof / 2, dof / 2
        )
    )
    return when(
        residual_dof > _LARGE_SAMPLE, chi_square_tail(dof * statistic, dof)
    ).otherwise(exact_p_value)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Compute a correlation's two-sided p-value for ``n`` rows, using Student's t with n - 2 degrees of freedom."""
    t_squared = try_divide(r * r * (n - 2), 1 - r * r)
    return when(F.abs(r) >= 1, 0.0).otherwise(f_tail(t_squared, lit(1), n - 2))
