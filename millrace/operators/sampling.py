"""Reproducible random splits and samples. Results depend only on the seed and row keys, never on row order."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import draws
from millrace.operators.ordering import top_k_per_group, with_row_numbers


def assign_weighted_split(
    weights: Mapping[str, float], keys: Sequence[str], seed: int
) -> Column:
    """Assign each row a split name independently, with probabilities proportional to ``weights``."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    random_value = draws.uniform(seed, *keys) * sum(weights.values())
    *bounds, _ = itertools.accumulate(weights.values())
    split_index = sum(
        ((random_value >= bound).cast("int") for bound in bounds), F.lit(0)
    )
    return F.lit(list(weights))[split_index]


def mark_exact_sample(
    df: DataFrame,
    keys: Sequence[str],
    sample_size: Callable[[Column], Column],
    seed: int,
    name: str,
) -> DataFrame:
    """Add a flag that is true for exactly ``sample_size(n)`` of the ``n`` rows, sampled uniformly."""
    shuffled = with_row_numbers(df, [draws.random_key(seed, *keys), *keys], "_drawn")
    n = shuffled.agg(F.count("*")).scalar()
    return shuffled.withColumn(name, F.col("_drawn") < sample_size(n)).drop("_drawn")


def sample_n(
    df: DataFrame, keys: Sequence[str], n: int, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample ``n`` rows uniformly from each group. Smaller groups are returned in full."""
    order = [draws.random_key(seed, *keys), *keys]
    if not by:
        return df.orderBy(*order).limit(n)
    return top_k_per_group(df, by, order, n, "_drawn").drop("_drawn")
