"""Categorical factors for regression: target rates per level, merging of similar levels, and one-hot encoding."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from millrace.operators.bands import aggregate_preceding_in_band
from millrace.operators.graph.pointers import resolve_pointer_chains
from millrace.operators.joins import attach
from millrace.runtime import collect_bounded, materialize

# Each merged level becomes a model term, so a higher cardinality than this is treated as an error.
MAX_LEVELS = 100_000


def compute_level_rates(
    df: DataFrame, factors: Sequence[str], target: str
) -> DataFrame:
    """Compute ``n``, ``successes`` and ``rate`` of a 0/1 target per ``factor`` and ``level`` in a single scan.

    ``level`` is a string. For numeric factors, ``number`` holds the numeric value used to sort the levels.
    """

    def to_level_struct(name: str) -> Column:
        number = (
            F.col(name)
            if isinstance(df.schema[name].dataType, NumericType)
            else F.lit(None)
        )
        return F.struct(
            F.lit(name).alias("factor"),
            F.col(name).cast("string").alias("level"),
            number.cast("double").alias("number"),
        )

    unpivoted = df.select(
        F.inline(F.array(*map(to_level_struct, factors))), target
    ).dropna(subset=["level", target])
    counts = unpivoted.groupBy("factor", "level", "number").agg(
        F.count("*").alias("n"), F.sum(target).alias("successes")
    )
    return counts.withColumn("rate", F.expr("successes / n"))


def merge_similar_levels(rates: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Add ``merged_level``, the label of the last preceding level whose rate is within ``tolerance``.

    A level with no match keeps its own label. Matches are found with a band join that compares rates as exact
    fractions. Labels are then propagated by pointer jumping, so a factor may have any number of levels.
    """
    levels = materialize(_with_parent_levels(rates, tolerance))
    roots = resolve_pointer_chains(
        levels.selectExpr("place AS id", "parent AS next")
    ).selectExpr("id AS place", "end")
    labels = levels.filter("parent IS NULL").selectExpr(
        "place AS end", "level AS merged_level"
    )
    return attach(levels.join(roots, "place"), labels, "end").select(
        *rates.columns, "merged_level"
    )


def _with_parent_levels(rates: DataFrame, tolerance: float) -> DataFrame:
    """Add each level's global sort position (``place``) and that of the last preceding similar level (``parent``)."""
    # Two long-division steps give 36 decimal places, enough to distinguish any ratios of counts below 10**17.
    scaled = f"cast(successes AS decimal(19, 0)) * {10**18}BD"
    digits = f"({scaled} div n) * {10**18}BD + cast({scaled} % n AS decimal(19, 0)) * {10**18}BD div n AS digits"
    ordered = rates.orderBy("factor", "number", "level")
    levels = materialize(
        ordered.selectExpr("*", "monotonically_increasing_id() AS place", digits)
    )
    max_diff = F.expr(f"{math.ceil(Fraction(str(min(tolerance, 2))) * 10**36) - 1}BD")
    parents = aggregate_preceding_in_band(
        levels, ["factor"], "place", "digits", max_diff, parent=("max", "place")
    )
    return levels.drop("digits").join(parents.drop("factor"), "place")


@dataclass(frozen=True)
class LevelMap:
    """A learned mapping, per factor, from each merged level (in level order) to its original levels."""

    groups: Mapping[str, Mapping[str, list[str]]]

    @classmethod
    def learn(
        cls, df: DataFrame, factors: Sequence[str], target: str, tolerance: float = 0.05
    ) -> LevelMap:
        """Learn a mapping that merges each factor's levels with similar ``target`` rates."""
        levels = _with_parent_levels(
            compute_level_rates(df, factors, target), tolerance
        ).select("place", "parent", "factor", "level")
        groups = {factor: {} for factor in factors}
        labels = {}
        for position, parent, factor, level in sorted(
            collect_bounded(levels, MAX_LEVELS, "levels")
        ):
            labels[position] = labels.get(parent, level)
            groups[factor].setdefault(labels[position], []).append(level)
        return cls(groups)

    def _is_level(self, factor: str, merged_level: str) -> Column:
        return F.col(factor).cast("string").isin(self.groups[factor][merged_level])

    def recode(self, df: DataFrame) -> DataFrame:
        """Replace each level with its merged level. Unknown levels and nulls are left unchanged."""

        def recode_factor(factor: str) -> Column:
            dtype = df.schema[factor].dataType
            cases = (
                F.when(self._is_level(factor, level), F.lit(level).cast(dtype))
                for level in self.groups[factor]
            )
            return F.coalesce(*cases, factor)

        return df.withColumns({factor: recode_factor(factor) for factor in self.groups})

    def indicators(self, drop_first: bool = False) -> dict[str, Column]:
        """Return a 0/1 indicator named ``<factor>=<merged level>`` per merged level, valid on raw or recoded rows.

        With ``drop_first``, each factor's first level is omitted as the reference level.
        """
        return {
            f"{factor}={level}": F.when(self._is_level(factor, level), 1).otherwise(0)
            for factor, levels in self.groups.items()
            for level in list(levels)[int(drop_first) :]
        }
