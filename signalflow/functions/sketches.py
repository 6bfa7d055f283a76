"""Fixed-size, mergeable sketches for approximate distinct counts and frequent items."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
REGISTER_BITS = 14


def distinct_sketch(*columns: str) -> Column:
    """Aggregate value combinations into a HyperLogLog sketch, skipping any that contain a null."""
    all_non_null = F.lit(True)
    for name in columns:
        all_non_null &= F.col(name).isNotNull()
    # Hash first to combine the columns into one value and to count '', which the sketch skips.
    return F.hll_sketch_agg(F.when(all_non_null, F.xxhash64(*columns)), REGISTER_BITS)


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Merge a group's HyperLogLog sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, allowDifferentLgConfigK=True))


def frequent_values(value: Column, min_support: float, max_error: float) -> Column:
    """Aggregate values into approximate top-k (`item`, `count`) pairs.

    Includes every value whose share of rows exceeds `min_support`. Each count is accurate to
    within `max_error` times the total row count. Memory usage depends only on `max_error`.
    """
    # The sketch's error is at most 3.5 divided by the number of counters.
    num_counters = math.ceil(3.5 / max_error)
    top_k = min(math.ceil(2 / min_support), num_counters)
    return F.call_function("approx_top_k", value, F.lit(top_k), F.lit(num_counters))
