"""Subtree aggregation over a forest by parallel tree contraction (Miller and Reif, 1985).

Each round rakes all leaves into their parents, then compresses unary chains by splicing out an independent set of
nodes. A removed node's amounts are added to its parent, which preserves the total of every remaining subtree. The
forest shrinks geometrically regardless of its depth. The expansion phase then replays the rounds in reverse:
a raked node already has its total, and a spliced node adds the total of its former child.

Updates to a parent are partially aggregated before the shuffle, and every join key is unique, so even a node with
a third of the forest as its children does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.runtime import materialize, materialize_counted, release

_IS_LEAF = "n_children = 0"


def with_child_stats(nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` and ``child``, the XOR of the child ids, which is the child's id if there is exactly one.

    ``nodes`` must have a unique long ``id`` and a ``parent`` that is null for roots.
    """
    child_stats = (
        nodes.groupBy("parent")
        .agg(F.count("*"), F.bit_xor("id"))
        .toDF("id", "n_children", "child")
    )
    return nodes.join(child_stats, "id", "left").fillna(0, ["n_children", "child"])


def aggregate_subtrees(nodes: DataFrame, **amounts: Column) -> DataFrame:
    """Sum each of the ``amounts`` over the subtree of every ``id``, including the node itself.

    ``nodes`` comes from :func:`with_child_stats`, and amounts must be non-null. Raises ``ValueError`` on a cycle.
    """
    amount_cols = list(amounts)
    amount_exprs = (amount.alias(name) for name, amount in amounts.items())
    forest, size = materialize_counted(
        nodes.select("id", "parent", "n_children", "child", *amount_exprs)
    )
    rounds = []
    while size:
        raked = materialize(_rake(forest, amount_cols))
        is_spliced = _is_spliced(len(rounds))
        rounds.append((forest, raked, is_spliced))
        prev_size, (forest, size) = size, materialize_counted(
            _compress(raked, is_spliced, amount_cols)
        )
        if size == prev_size:
            raise ValueError("the parents form a cycle")

    totals = forest.select("id", *amount_cols)
    for forest, raked, is_spliced in reversed(rounds):
        child_totals = totals.select(
            F.col("id").alias("child"), F.struct(*amount_cols).alias("more")
        )
        spliced = (
            raked.filter(is_spliced)
            .join(child_totals, "child")
            .select("id", *_add_child_amounts(amount_cols))
        )
        prev_totals = totals
        totals = materialize(
            totals.union(spliced).union(
                forest.filter(_IS_LEAF).select("id", *amount_cols)
            )
        )
        release(prev_totals, forest, raked)
    return totals


def _rake(forest: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    return _merge_into_parents(forest, F.expr(_IS_LEAF), amount_cols)


def _compress(
    forest: DataFrame, is_spliced: Column, amount_cols: Sequence[str]
) -> DataFrame:
    new_parents = forest.filter(is_spliced).selectExpr(
        "child AS id", "parent AS grandparent"
    )
    relinked = _merge_into_parents(forest, is_spliced, amount_cols).join(
        new_parents, "id", "left"
    )
    return relinked.withColumn("parent", F.coalesce("grandparent", "parent")).drop(
        "grandparent"
    )


def _merge_into_parents(
    forest: DataFrame, is_removed: Column, amount_cols: Sequence[str]
) -> DataFrame:
    """Drop the nodes matching ``is_removed``, adding their amounts to their parents and updating the child stats."""
    parent_updates = (
        forest.filter(is_removed)
        .groupBy(F.col("parent").alias("id"))
        .agg(
            F.expr(f"count_if({_IS_LEAF}) AS lost"),
            F.expr("bit_xor(id ^ child) AS replaced"),
            F.struct(*(F.sum(name).alias(name) for name in amount_cols)).alias("more"),
        )
    )
    child_stats = F.expr("n_children - coalesce(lost, 0) AS n_children"), F.expr(
        "child ^ coalesce(replaced, 0) AS child"
    )
    return (
        forest.filter(~is_removed)
        .join(parent_updates, "id", "left")
        .select("id", "parent", *child_stats, *_add_child_amounts(amount_cols))
    )


def _add_child_amounts(amount_cols: Sequence[str]) -> list[Column]:
    return [
        (F.col(name) + F.coalesce(F.col("more")[name], F.lit(0))).alias(name)
        for name in amount_cols
    ]


def _is_spliced(round_index: int) -> Column:
    """Build a predicate for non-root, single-child nodes that rank below both their parent and child in this round.

    Ids are ranked by a round-specific bit, with a hash as the tiebreaker. This removes a third of any chain on
    average, and half of a chain of consecutive ids.
    """

    def rank_sql(id_col: str) -> str:
        return f"struct(-bit_get({id_col}, {round_index % 64}), xxhash64('{round_index}', {id_col}))"

    is_local_min = (
        f"{rank_sql('id')} < least({rank_sql('parent')}, {rank_sql('child')})"
    )
    return F.expr(f"n_children = 1 AND parent IS NOT NULL AND {is_local_min}")
