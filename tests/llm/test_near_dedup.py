import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.functions.arrow import to_matrix
from millrace.llm import queries
from millrace.llm.near_dedup import (
    SimilarityConfig,
    cluster_near_duplicates,
    remove_near_duplicates_by_original_text,
    remove_near_duplicates,
)
from millrace.llm.order_minhash import (
    OrderMinHash,
    edit_distance_lower_bounds,
    is_within_edit_distance,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_random_words,
    find_component_ids,
    generate_random_text,
    read_table_rows,
)
from tests.support import assert_rows, find_broadcast_joins


def edit_distance(a, b):
    row = offsets = np.arange(len(b) + 1)
    for element in a:
        costs = np.minimum(
            row[1:] + 1, row[:-1] + np.array([element != other for other in b], int)
        )
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return row[-1]


def brute_force_near_dedup(rows):
    ids = [row[0] for row in rows]
    words = [row[1].lower().split() for row in rows]
    word_counts = [Counter(doc_words) for doc_words in words]

    def is_near_duplicate(a, b):
        max_length = max(len(words[a]), len(words[b]))
        n_unmatched = max_length - (word_counts[a] & word_counts[b]).total()
        return (
            5 * n_unmatched <= max_length
            and 5 * edit_distance(words[a], words[b]) <= max_length
        )

    cluster_ids = find_component_ids(
        ids,
        [
            pair
            for pair in itertools.combinations(range(len(rows)), 2)
            if is_near_duplicate(*pair)
        ],
    )
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in zip(ids, cluster_ids)
    ]


@given(st.text("abc", max_size=14), st.text("abc", max_size=14), st.integers(1, 16))
@settings(deadline=None, max_examples=1000)
def test_banded_alignment_and_lower_bound_agree_with_exact_edit_distance(a, b, step):
    distance = int(edit_distance(a, b))
    assert [is_within_edit_distance(a, b, limit, step) for limit in range(15)] == [
        distance <= limit for limit in range(15)
    ]
    if a and b:
        words = np.array([*map(ord, a + b)], np.uint64)
        assert (
            edit_distance_lower_bounds(
                *OrderMinHash(k=1).kmers(words, np.array([len(a), len(b)]))
            )[0, 1]
            <= distance
        )


def test_edit_distance_distinguishes_long_texts_with_swapped_halves():
    words = generate_random_words("halves", 60_000)
    assert not is_within_edit_distance(words, words[30_000:] + words[:30_000], 12_000)
    assert is_within_edit_distance(words, words[6000:] + words[:6000], 12_000)


def test_sketch_collision_rate_reflects_overlap_and_order():
    paragraphs = [generate_random_text(n, 200) for n in range(10)]
    texts = [
        " ".join(paragraphs),
        " ".join(paragraphs[:8]),
        " ".join(paragraphs[::-1]),
        "x " * 104,
        "x " * 54,
    ]
    similarity = SimilarityConfig(sketch=OrderMinHash(sampled=3, bands=2000))
    bands = to_matrix(similarity.sketches(pa.array(texts))["bands"])
    assert (bands[0] == bands[1]).mean() == pytest.approx(0.8**3, abs=0.04)
    assert (bands[0] == bands[2]).mean() < 0.03
    assert (bands[3] == bands[4]).mean() == pytest.approx(0.5**3, abs=0.04)


def test_corpus_matches_brute_force(spark, tiny):
    expected = brute_force_near_dedup(
        read_table_rows(tiny, "documents", "doc_id", "text")
    )
    assert sum(not row[2] for row in expected) > 10
    assert_rows(queries.near_dedup(spark, tiny), expected)


def test_small_tiles_preserve_near_threshold_matches_in_large_buckets(
    spark, many_partitions
):
    base = generate_random_text("base", 120)
    words = generate_random_words("drift", 300)
    variants = [replace_random_words(base, n, 1 + n % 5) for n in range(50)]
    texts = [
        *variants,
        *(replace_random_words(text, -n, 1) for n, text in enumerate(variants[::3], 1)),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    rows = [(n * 37 % 101, text) for n, text in enumerate(texts)]
    similarity = SimilarityConfig(
        sketch=OrderMinHash(sampled=1, sketches_per_band=1, bands=6)
    )
    assert_rows(
        cluster_near_duplicates(documents(spark, rows), similarity, chunk_docs=4),
        brute_force_near_dedup(rows),
    )


def test_detects_edited_copies_only_within_edit_distance_threshold(spark):
    edit_percents = [3, 5, 10, 15, 21]
    sources = [
        (100 * n + percent, generate_random_text(f"{n} {percent}", 200))
        for n in range(50)
        for percent in edit_percents
    ]
    rows = sources + [
        (doc_id + 10_000, replace_random_words(text, doc_id, 2 * (doc_id % 100)))
        for doc_id, text in sources
    ]
    duplicates = (
        cluster_near_duplicates(documents(spark, rows)).filter("NOT kept").collect()
    )
    assert all(row.class_id == row.doc_id - 10_000 for row in duplicates)
    duplicate_counts = Counter(row.doc_id % 100 for row in duplicates)
    assert [duplicate_counts[percent] for percent in (3, 5, 10, 21)] == [
        50,
        50,
        50,
        0,
    ] and duplicate_counts[15] >= 45


@pytest.mark.parametrize("max_spoiled", [20, None])
def test_detects_near_duplicates_among_pages_sharing_a_template(spark, max_spoiled):
    pages = [
        f"{generate_random_text('template', 120)} {generate_random_text(n, 10 + n)}"
        for n in range(150)
    ]
    rows = list(
        enumerate(
            [
                *pages[::-1],
                *(
                    replace_random_words(page, n, 10)
                    for n, page in enumerate(pages[::5])
                ),
            ]
        )
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(max_spoiled=max_spoiled), chunk_docs=16
    )
    assert_rows(clusters_df, brute_force_near_dedup(rows))


def test_dedup_uses_original_text_only_if_it_contains_the_document_lines(spark):
    shared_text = generate_random_text("shared", 200)
    unique_texts = [generate_random_text(n, 10) for n in range(4)]
    originals_df = documents(
        spark,
        [(n, f"{shared_text}\n{unique_texts[n]}") for n in range(4)]
        + [(None, shared_text), (5, None)],
    )
    rows = [
        (1, f"{shared_text}\n{unique_texts[1]}"),
        (3, "another text"),
        (4, shared_text),
        (None, shared_text),
        (5, None),
        *[(2, unique_texts[2])] * 2,
    ]
    deduped_df = remove_near_duplicates_by_original_text(
        documents(spark, rows), originals_df
    )
    assert deduped_df.columns == originals_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), rows[:5])
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_edge_case_rows(spark):
    first = generate_random_text(1, 100)
    second = generate_random_text(2, 100)
    long_text = generate_random_text(3, 60_000)
    rows = [
        (1, f"{first} {second}"),
        (2, f"{second} {first}"),
        (3, f"{first}\n{second}".upper()),
        (4, None),
        (5, " "),
    ]
    rows += [
        (6, "short one"),
        (6, "short one"),
        (None, "short one"),
        (6, "short two"),
        (None, "nameless"),
    ]
    rows += [(8, long_text), (7, replace_random_words(long_text, 0, 50))]
    docs_df = documents(spark, rows)
    expected = [
        (1, 1, True),
        (2, 2, True),
        (3, 1, False),
        (4, 4, True),
        (5, 4, False),
        *[(6, 6, True)] * 3,
    ]
    expected += [(None, 6, False), (None, None, True), (8, 7, False), (7, 7, True)]
    assert_rows(cluster_near_duplicates(docs_df), expected)
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"), [rows[n] for n in (0, 1, 3, 5, 8, 9, 11)]
    )


@pytest.mark.parametrize("chunk_docs", [2, 512])
def test_detects_duplicates_in_large_bucket_regardless_of_tile_size(spark, chunk_docs):
    """With a single band, duplicates hashed on their shared template can only be matched in the template's bucket."""
    similarity = SimilarityConfig(sketch=OrderMinHash(sampled=1, bands=1))
    pages = [
        f"{generate_random_text('template', 100)} {generate_random_text(n, 100)}"
        for n in range(24)
    ]
    rows = list(enumerate([*pages, *(page.upper() for page in pages)]))
    assert_rows(
        cluster_near_duplicates(documents(spark, rows), similarity, chunk_docs),
        brute_force_near_dedup(rows),
    )


def test_mixed_width_bitmaps_keep_true_matches_and_prune_template_only_matches():
    words = generate_random_words("grown", 140)
    texts = [" ".join(words[:length]) for length in (15, 17, 60, 70, 120, 140)]
    texts += [
        f"{generate_random_text('template', 100)} {' '.join(generate_random_words(f'own {n}', 100))}"
        for n in range(6)
    ]
    id_columns = dict.fromkeys(
        ["group", "row_chunk", "column_chunk", "node", "root"], np.arange(len(texts))
    )
    tile = pa.record_batch(id_columns | SimilarityConfig().bitmaps(pa.array(texts)))
    assert SimilarityConfig().contenders(tile)["node"].to_pylist() == list(range(6))


def test_detects_cross_tile_duplicates_whose_words_are_unique_within_their_tile(spark):
    pages = [
        f"{generate_random_text('template', 120)} {generate_random_text(n, 60)}"
        for n in range(12)
    ]
    rows = list(
        enumerate(
            [
                *pages,
                *(replace_random_words(page, n, 5) for n, page in enumerate(pages)),
            ]
        )
    )

    class SingleBucketConfig(SimilarityConfig):
        def sketches(self, texts):
            return super().sketches(texts) | {"bands": pa.array([[0]] * len(texts))}

    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SingleBucketConfig(max_spoiled=0), chunk_docs=4
    )
    assert_rows(clusters_df, brute_force_near_dedup(rows))


def test_lsh_band_join_is_not_broadcast(spark, stored_plans):
    rows = [
        (0, generate_random_text(0, 100)),
        (1, replace_random_words(generate_random_text(0, 100), 1, 2)),
        (2, generate_random_text(2, 100)),
    ]
    assert_rows(
        cluster_near_duplicates(documents(spark, rows)), brute_force_near_dedup(rows)
    )
    assert ("band", "Inner") not in find_broadcast_joins(stored_plans)
