"""Deterministic random values derived from row keys. Unlike ``randn``, they do not depend on partitioning."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

_FRACTION_BITS = 52


def standard_normal(*key_cols: Column) -> Column:
    """Return one standard normal sample per distinct key (Box-Muller transform of two hashes)."""
    radius = sqrt(-2 * log(_hash_to_uniform(lit("radius"), *key_cols)))
    return radius * cos(math.tau * _hash_to_uniform(lit("angle"), *key_cols))


def _hash_to_uniform(*key_cols: Column) -> Column:
    """Hash the key columns to a uniform value in the open interval (0, 1)."""
    return (
        shiftrightunsigned(xxhash64(*key_cols), 64 - _FRACTION_BITS) + 0.5
    ) / 2.0**_FRACTION_BITS
