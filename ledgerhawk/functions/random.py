"""Repeatable randomness.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on a
different cluster would draw differently.  Here a draw is a hash of the
seed, a row key and a purpose string: the same inputs give the same draw
anywhere, and different purposes give independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def uniform(key: Column, seed: int, purpose: str = "") -> Column:
    """A uniform draw in [0, 1) from (seed, purpose, key)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def gaussian(key: Column, seed: int, purpose: str = "") -> Column:
    """A standard normal draw (Box-Muller on two independent uniforms)."""
    u1 = uniform(key, seed, purpose + "#1")
    u2 = uniform(key, seed, purpose + "#2")
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)
