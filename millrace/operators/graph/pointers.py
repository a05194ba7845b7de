"""Pointer jumping (Wyllie, 1979). The number of rounds is logarithmic in the length of the longest chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.runtime import materialize, materialize_observed, release

# Number of jumps per round, each a join against the previous round's pointers.
_JUMPS_PER_ROUND = 3


def resolve_pointer_chains(pointers: DataFrame, length: str = "1") -> DataFrame:
    """Return each ``id`` with the ``end`` of its chain and ``steps``, the sum of the ``length`` expression along it.

    ``pointers`` must have unique ids, each with a ``next`` id that is null at the end of a chain. Chains may merge
    into trees, ending at the root; adaptive query execution handles the resulting join key skew. Raises
    ``ValueError`` if the pointers form a cycle.
    """
    steps_expr = f"IF(next IS NULL, 0L, {length}) AS steps"
    initial = pointers.selectExpr(
        "id", "coalesce(next, id) AS end", steps_expr, "next IS NULL AS done"
    )
    state, n_pending = materialize(initial), None
    while n_pending != 0:
        lookup = state.toDF("end", "further", "more", "arrived")
        pending = state.filter("NOT done")
        for _ in range(_JUMPS_PER_ROUND):
            pending = pending.join(lookup, "end").selectExpr(
                "id", "further end", "steps + more AS steps", "arrived done"
            )
        updated, stats = materialize_observed(
            state.filter("done").union(pending), open=F.expr("count_if(NOT done)")
        )
        if stats["open"] == n_pending:
            raise ValueError("the pointers form a cycle")
        release(state)
        state, n_pending = updated, stats["open"]
    return state.drop("done")
