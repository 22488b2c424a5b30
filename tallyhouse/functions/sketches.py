"""Approximate aggregates that use bounded memory regardless of group size."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, percentile_approx

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# The rank error of a quantile sketch is at most the number of values divided by its accuracy.
_QUANTILE_ACCURACY = 1000
# 2**14 registers estimate a distinct count with a standard error below 1%.
_HLL_PRECISION_BITS = 14


def approx_quartiles(value: Column | str) -> list[Column]:
    """Return the aggregates ``q25``, ``q50`` and ``q75``. Each is an input value with at most 0.1% rank error."""
    estimates = percentile_approx(value, list(QUARTILES.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(QUARTILES)]


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch. Use ``hll_sketch_estimate`` to get the approximate distinct count."""
    return hll_sketch_agg(value, _HLL_PRECISION_BITS)
