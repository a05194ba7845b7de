"""Dyadic bucketing of integer ranges, used to rewrite range joins as equi-joins.

Bucket ``b`` at ``scale`` ``s`` covers ``[b * 2**s, (b + 1) * 2**s)``. A point falls in one bucket per scale, and a
range decomposes into at most two buckets per scale. A point is in a range if and only if they share a bucket, in
which case they share exactly one. String arguments are non-negative SQL expressions of type long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def explode_point_buckets(df: DataFrame, point: str, max_length: str) -> DataFrame:
    """Explode each row into every ``scale`` and ``bucket`` containing ``point``, for ranges up to ``max_length``."""
    return df.selectExpr("*", _explode_scales_sql(max_length)).selectExpr(
        "*", f"shiftright({point}, scale) AS bucket"
    )


def explode_range_buckets(df: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each row into every ``scale`` and ``bucket`` of ``[start, end)``. Empty ranges produce no rows."""
    first_bucket = f"-shiftright(-({start}), scale)"
    stop_bucket = f"shiftright({end}, scale)"
    # Interior buckets merge pairwise into the next scale, leaving only an odd first bucket and an even last bucket.
    boundary_df = df.selectExpr(
        "*", _explode_scales_sql(f"({end}) - ({start})")
    ).filter(f"{first_bucket} < {stop_bucket}")
    boundary_df = boundary_df.selectExpr(
        "*",
        f"posexplode(array({stop_bucket} - 1, {first_bucket})) AS (_parity, bucket)",
    )
    return boundary_df.filter("bucket % 2 = _parity").drop("_parity")


def _explode_scales_sql(length: str) -> str:
    return f"explode(sequence(0, length(bin(greatest({length}, 1))) - 1)) AS scale"
