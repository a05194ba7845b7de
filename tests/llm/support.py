"""Synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq

from millrace.runtime import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key digest text_hash node id label score kept runs lines host path block ids held_out doc".split()


def documents(spark, rows):
    """Build ``documents`` from ``doc_id, text`` rows, with null metadata and extra columns to test name collisions."""
    docs = create_local_df(spark, rows, "doc_id long, text string")
    return docs.selectExpr(
        "*",
        *(
            "CAST(NULL AS string) AS lang",
            "CAST(NULL AS string) AS source",
            "CAST(NULL AS long) AS n_chars",
        ),
        *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"]),
    )


def make_conversations(spark, rows):
    """Build a DataFrame from ``conv_id, turn, role, text`` rows, with extra columns to test name collisions."""
    turns = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    extra_cols = [
        *CONFLICTING_COLUMNS,
        *"depth parent n_tokens total system start end cell offset count _range odd.name".split(),
    ]
    return turns.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_cols))


def read_table_rows(tables, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{tables}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_random_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bcdfghklmnprstvaeiou", k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]


def generate_random_text(seed, n_words):
    return " ".join(generate_random_words(seed, n_words))


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in ``text`` with generated words."""
    words, rng = text.split(), random.Random(seed)
    for index, word in zip(
        rng.sample(range(len(words)), n_edits),
        generate_random_words(f"new {seed}", n_edits),
    ):
        words[index] = word
    return " ".join(words)


def find_component_ids(ids, edges):
    """Return the minimum ID in each node's connected component. ``edges`` are pairs of indices into ``ids``."""
    roots = list(range(len(ids)))
    for src, dst in edges:
        if roots[src] != roots[dst]:
            roots = [roots[src] if root == roots[dst] else root for root in roots]
    min_id_by_root = {}
    for root, node_id in zip(roots, ids):
        min_id_by_root[root] = min(min_id_by_root.get(root, node_id), node_id)
    return [min_id_by_root[root] for root in roots]
