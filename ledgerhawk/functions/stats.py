"""Closed-form statistical functions as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chebyshev coefficients of the complementary error function approximation
# erfc(z) = t exp(-z^2 + P(t)), t = 1 / (1 + z / 2), fractional error below
# 1.2e-7 for every z >= 0 (Numerical Recipes, "erfcc").
ERFC_COEFFS = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
               0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]


def erfc(z: Column) -> Column:
    """Complementary error function for z >= 0."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    poly = F.lit(ERFC_COEFFS[-1])
    for c in reversed(ERFC_COEFFS[:-1]):
        poly = F.lit(c) + t * poly
    return t * F.exp(-z * z + poly)


def chi2_sf_1df(x: Column) -> Column:
    """Upper tail of the chi-squared law with one degree of freedom."""
    return erfc(F.sqrt(x / F.lit(2.0)))
