"""Build a prefix trie of conversations and measure the tokens saved by processing each shared turn once.

Each node has a 128-bit key: the cumulative XOR of its turns' hashes, each salted with its depth. The cumulative value
carries across sorted range partitions, so neither a very long conversation nor a very common prefix has to fit in a
single task, and no text is shuffled. Subtree totals are computed by tree contraction.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.corpus import select_turns
from millrace.llm.tree_contraction import aggregate_subtrees, with_child_stats
from millrace.operators.joins import attach
from millrace.operators.ordering import SortedGroups
from millrace.runtime import materialize, release

_PREFIX_KEYS = ["depth", "high", "low"]
_TURN_DIGEST_SQL = "substring(unhex(sha2(concat(length(role), ':', role, text), 256)), 1, 16) AS digest"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns, shared by all conversations that start with that prefix.

    Attributes:
        nodes: the ``node`` id, its ``parent`` and ``depth``; ``conv_id`` and ``parent_conv_id``, the smallest
            conversation ids under the node and its parent; ``n_convs`` and ``n_children``; the ``n_tokens`` and
            ``digest`` of its last turn; and the subtree totals ``n_leaves`` and ``saved_tokens`` (the tokens saved by
            processing each shared turn once).
        ends: each ``conv_id`` with its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        conversations: DataFrame,
        conv_ids: DataFrame | None = None,
        tokens: Callable[[Column], Column] = F.length,
    ) -> PrefixTrie:
        """Build the trie by matching turns on role and text. The root has depth 0 and no turn.

        ``conv_ids`` may list additional conversations, which end at the root if they have no rows. ``tokens`` returns
        the length of a text, by default in code points.

        Rows are ordered by ``turn``, nulls first, with ties broken by a digest of role and text. A duplicate row counts
        as another turn. A null role or text is treated as empty, texts are hashed without truncation, and rows with a
        null ``conv_id`` are dropped. Other columns are ignored. Empty input produces no nodes, not even a root.
        """
        prefixes = materialize(
            _build_prefixes(select_turns(conversations), conv_ids, tokens)
        )
        shared_aggs = (
            F.first(column).alias(column)
            for column in ("high_step", "low_step", "n_tokens")
        )
        id_aggs = F.min("position").alias("id"), F.min("conv_id").alias("conv_id")
        distinct_prefixes = materialize(
            prefixes.groupBy(*_PREFIX_KEYS, "digest").agg(
                *id_aggs, F.count("*").alias("n_convs"), *shared_aggs
            )
        )
        terminal_keys = prefixes.groupBy("conv_id").agg(
            F.max("depth"), F.bit_xor("high_step"), F.bit_xor("low_step")
        )
        terminal_nodes = attach(
            terminal_keys.toDF("conv_id", *_PREFIX_KEYS),
            distinct_prefixes.select(*_PREFIX_KEYS, "id"),
            _PREFIX_KEYS,
        )
        terminal_nodes = materialize(terminal_nodes.selectExpr("conv_id", "id AS node"))
        tree = materialize(with_child_stats(_with_parents(distinct_prefixes)))
        release(prefixes, distinct_prefixes)

        is_leaf = F.expr("bigint(n_children = 0)")
        saved_tokens = F.expr("(n_convs - 1) * n_tokens")
        nodes = tree.join(
            aggregate_subtrees(tree, n_leaves=is_leaf, saved_tokens=saved_tokens), "id"
        )
        return cls(nodes.drop("child").withColumnRenamed("id", "node"), terminal_nodes)

    def with_texts(self, conversations: DataFrame) -> DataFrame:
        """Add the ``role`` and ``text`` of each node's last turn (null at the root). Each shared turn appears once."""
        join_keys = ["conv_id", "digest"]
        turns = (
            select_turns(conversations)
            .selectExpr("conv_id", _TURN_DIGEST_SQL, "role", "text")
            .dropDuplicates(join_keys)
        )
        return attach(self.nodes, turns, join_keys, "left")


def _build_prefixes(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per prefix of each conversation, including the empty prefix, ordered by ``position``."""
    n_tokens = (
        F.coalesce(tokens(F.col("text")), F.lit(0)).cast("long").alias("n_tokens")
    )
    all_conv_ids = turns.select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(
            conv_ids.select(F.col("conv_id").cast("long")).dropna()
        )
    root_rows = all_conv_ids.distinct().selectExpr(
        "conv_id", "0L AS is_turn", "0L AS n_tokens"
    )
    rows = turns.select(
        "conv_id", F.expr("1L AS is_turn"), "turn", F.expr(_TURN_DIGEST_SQL), n_tokens
    )
    rows = materialize(rows.unionByName(root_rows, allowMissingColumns=True))
    sorted_groups = SortedGroups.of(
        rows, ["conv_id"], ["is_turn", "turn", "digest"]
    ).running(depth=("sum", "is_turn"))
    release(rows)
    salted_hashes = {
        half: F.expr(f"is_turn * xxhash64('{half}', depth, digest)")
        for half in ("high", "low")
    }
    prefixes = sorted_groups.running(
        **{half: ("bit_xor", turn_hash) for half, turn_hash in salted_hashes.items()}
    ).rows("position")
    return prefixes.withColumns(
        {f"{half}_step": turn_hash for half, turn_hash in salted_hashes.items()}
    ).drop("is_turn", "turn")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Join each node to its parent, deriving the parent's key by XORing out the hash of the last turn."""
    parent_key_exprs = (
        "depth - 1 AS above",
        "high ^ high_step AS high",
        "low ^ low_step AS low",
    )
    children = nodes.selectExpr(
        "id", "depth", "conv_id", "n_convs", "n_tokens", "digest", *parent_key_exprs
    )
    parents = nodes.selectExpr(
        "depth AS above", "high", "low", "id AS parent", "conv_id AS parent_conv_id"
    )
    return attach(children, parents, ["above", "high", "low"], "left").drop(
        "above", "high", "low"
    )
