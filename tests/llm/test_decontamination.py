import functools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries, seeds
from millrace.llm.cells import IVFIndex, IVFConfig
from millrace.llm.decontamination import (
    EXCERPT,
    LATENT,
    RARE_WORDS,
    MatchCriteria,
    lcs_length,
    find_benchmark_items,
    mark_contaminated,
)
from millrace.llm.latent import (
    N_HASHED_TERMS,
    LatentSpace,
    split_passages,
    normalize_rows,
)
from millrace.llm.stretches import (
    WordSpans,
    aligned_words_upper_bound,
    shared_words_upper_bound,
)
from millrace.llm.words import Words
from millrace.runtime import create_local_df
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_random_text,
    read_table_rows,
)
from tests.support import assert_rows


def normalized(text):
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


@given(st.text("abc", max_size=12), st.text("abcd", max_size=12))
@settings(deadline=None)
def test_lcs_length_matches_recursive_definition(a, b):
    @functools.cache
    def recursive_lcs(i, j):
        return (
            i
            and j
            and max(
                recursive_lcs(i - 1, j),
                recursive_lcs(i, j - 1),
                recursive_lcs(i - 1, j - 1) + (a[i - 1] == b[j - 1]),
            )
        )

    assert lcs_length(a, b) == recursive_lcs(len(a), len(b))


def test_singular_values_match_dense_svd(spark):
    texts = [
        replace_random_words(generate_random_text(n % 5, 12), n, 1) for n in range(300)
    ]
    space = LatentSpace.fit(
        documents(spark, list(enumerate(texts))), documents(spark, []), rank=24
    )
    words = Words.normalized(pa.array(texts))
    terms = split_passages(words.hashes(), words.counts)[0][::2]
    has_term = (terms[:, :, None] == np.setdiff1d(terms, [N_HASHED_TERMS])).any(axis=1)
    tfidf = has_term * (np.log(301 / (has_term.sum(axis=0) + 1)) + 1)
    expected = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True), compute_uv=False
    )
    assert space.singular_values[:5] == pytest.approx(expected[:5], rel=0.02)


def test_corpus_matches_brute_force_substring_search(spark, small):
    items = [
        (item_id, normalized(text))
        for item_id, text in read_table_rows(small, "benchmark", "item_id", "text")
    ]
    texts = [
        (doc_id, normalized(text))
        for doc_id, text in read_table_rows(small, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, ",".join(str(n) for n, item in items if item in text))
        for doc_id, text in texts
    ]
    assert sum(bool(row[1]) for row in expected) > 10
    assert_rows(
        queries.benchmark_contamination(spark, small).select("doc_id", "item_ids"),
        expected,
    )


def test_paraphrase_recall(spark, small, large):
    items = read_table_rows(large, "benchmark", "item_id", "text")[40:]
    corpus = read_table_rows(small, "documents", "doc_id", "text")
    rows = corpus[3 * len(items) :]
    injected_pairs = set()
    for (doc_id, text), (item_id, item) in zip(corpus, items * 3):
        words = text.split()
        paraphrase = replace_random_words(item, doc_id, len(item.split()) // 5)
        rows.append(
            (
                doc_id,
                " ".join([*words[: doc_id % 50], paraphrase, *words[doc_id % 50 :]]),
            )
        )
        injected_pairs.add((doc_id, item_id))
    matches = find_benchmark_items(
        documents(spark, rows),
        create_local_df(spark, items, "item_id long, text string"),
    )
    pairs = set(map(tuple, matches.select("doc_id", "item_id").collect()))
    assert pairs <= injected_pairs and len(pairs) >= 0.95 * len(injected_pairs)


def test_answer_matching_and_edge_case_rows_across_benchmark_blocks(spark):
    question = generate_random_text("question", 30)
    other = generate_random_text("other", 16)
    filler = generate_random_text("filler", 40)
    paraphrase = " ".join(
        question.split()[:18] + [generate_random_text("reworded", 12)]
    )
    items = [(1, question, "forty two")] * 2 + [
        (2, other, None),
        (3, None, "x"),
        (4, "too short", ""),
    ]
    rows = [
        (1, f"{filler} {paraphrase}? Forty-two!"),
        (2, f"{filler} {paraphrase}? No idea."),
        (3, "forty two, too short"),
    ]
    rows += [
        *[(4, other.upper())] * 2,
        (None, f"{other} {question}"),
        (5, None),
        (6, f"{generate_random_text(6, 100_000)} {other}"),
    ]
    fragmented = " ".join(
        question.split()[:12]
        + [generate_random_text("between", 6)]
        + question.split()[18:24]
        + [generate_random_text("after", 6)]
    )
    rows += [(7, f"{fragmented}? Forty-two!"), (8, f"{fragmented}? No idea.")]
    benchmark = create_local_df(
        spark, items, "item_id long, text string, solution string"
    )
    assert_rows(
        mark_contaminated(
            documents(spark, rows), benchmark, answer="solution", block_bytes=300
        ).drop("found_by"),
        [
            *[(doc_id, True, [1], 0.6) for doc_id in (1, 2, 7)],
            *[(doc_id, False, [], 0.0) for doc_id in (3, 5, 8)],
            *[(doc_id, True, [2], 1.0) for doc_id in (4, 4, 6)],
            (None, True, [1, 2], 1.0),
        ],
    )


def test_matches_excerpts_of_long_items_but_not_suffix_alone(spark):
    long_item = generate_random_text("long", 300).split()
    short_item = generate_random_text("short", 9).split()
    filler = generate_random_text("filler", 40).split()
    excerpts = [
        (n, " ".join(filler[:n] + long_item[17 * n : 17 * n + 24] + filler[n:]))
        for n in range(12)
    ]
    fragmented = [
        word
        for start in range(0, 120, 20)
        for word in long_item[start : start + 19] + ["gap"]
    ]
    excerpts += [(21, " ".join(long_item[100:123])), (22, " ".join(fragmented))]
    excerpts += [
        (24, " ".join(long_item[:20] + ["changed"] + long_item[21:40])),
        (25, " ".join(filler + long_item[7:20] + filler)),
    ]
    sparse = [word for start in range(0, 120, 2) for word in (long_item[start], "gap")]
    clean_rows = [
        (20, " ".join(short_item[-5:])),
        (26, " ".join(long_item[100:112])),
        (27, " ".join(sparse)),
    ]
    rows = [*excerpts, *clean_rows, (23, " ".join(short_item[:2] + short_item[-5:]))]
    benchmark = create_local_df(
        spark,
        [(1, " ".join(long_item)), (2, " ".join(short_item))],
        "item_id long, text string",
    )
    matches = find_benchmark_items(documents(spark, rows), benchmark).select(
        "doc_id", "item_id"
    )
    assert_rows(matches, [*((n, 1) for n, _ in excerpts), (23, 2)])


def test_excerpt_match_tolerates_four_edits_but_not_five(spark):
    rng = np.random.default_rng(0)
    item = [f"word{n}" for n in range(100)]
    rows = []
    for doc_id in range(400):
        source, words = iter(item[doc_id % 70 :]), []
        edit_positions = rng.choice(12, 4 + doc_id // 200, replace=False)
        for pos in range(13):
            words.append(next(source))
            if pos in edit_positions:
                n_inserted, n_deleted = [(1, 1), (1, 0), (0, 1)][rng.integers(3)]
                words += ["new"] * n_inserted
                if n_deleted:
                    next(source)
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_random_text(doc_id, doc_id % 30),
                        *words,
                        generate_random_text(-doc_id, doc_id % 7),
                    ]
                ),
            )
        )
    benchmark = create_local_df(
        spark, [(1, " ".join(item))], "item_id long, text string"
    )
    assert_rows(
        find_benchmark_items(documents(spark, rows), benchmark).select("doc_id"),
        zip(range(200)),
    )


@pytest.mark.parametrize("changed_share", [0, 0.25])
def test_short_items_of_every_length_match_brute_force(spark, small, changed_share):
    corpus = [
        normalized(text).split()
        for (text,) in read_table_rows(small, "documents", "text")
    ]
    # Synthetic items: reversed texts still resemble prose but do not duplicate the corpus.
    item_sources = list(
        {
            tuple(words[:8]): words[22::-1]
            for words in corpus
            if len(set(words[:23])) > 18
        }.values()
    )
    items = [item_sources[n][: 6 + n % 18] for n in range(540)]
    quotes = [
        replace_random_words(" ".join(item), n, int(changed_share * len(item))).split()
        for n, item in enumerate(items)
    ]
    texts = [
        doc[: n % 50] + quote + doc[n % 50 :]
        for n, (doc, quote) in enumerate(zip(corpus[::-1], quotes))
    ]
    benchmark = create_local_df(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )
    matches = find_benchmark_items(
        documents(spark, list(enumerate(map(" ".join, texts)))), benchmark
    )
    pairs = set(map(tuple, matches.select("doc_id", "item_id").collect()))

    def contains_item(words, item):
        windows = (
            words[start : start + len(item) * 4 // 3]
            for start, word in enumerate(words)
            if word in item
        )
        return any(lcs_length(item, window) >= 0.75 * len(item) for window in windows)

    expected = {
        (doc_id, item_id)
        for doc_id, (words, word_set) in enumerate(zip(texts, map(set, texts)))
        for item_id, item in enumerate(items)
        if sum(word in word_set for word in item) >= 0.75 * len(item)
        and contains_item(words, item)
    }
    assert expected >= {(n, n) for n in range(len(items))}
    assert not expected - pairs, f"missed {len(expected - pairs)} of {len(expected)}"
    assert len(pairs - expected) <= 0.02 * len(expected)


def test_very_short_items_require_exact_match_and_rare_words(spark):
    filler = generate_random_text("filler", 5000)
    items = [(n, generate_random_text(n, n)) for n in (3, 4, 5)]
    rows = [(n, f"{filler} {item.upper()}, {filler}") for n, item in items]
    rows += [
        (6, items[2][1].replace(" ", " gap ", 1)),
        (7, replace_random_words(items[2][1], 0, 1)),
        (8, "and so on " * 200),
    ]
    benchmark = create_local_df(
        spark, [*items, (8, "and so on")], "item_id long, text string"
    )
    matches = find_benchmark_items(documents(spark, rows), benchmark)
    assert_rows(matches.select("doc_id", "item_id"), [(3, 3), (4, 4), (5, 5)])


def test_seed_clusters_match_brute_force_across_batches(monkeypatch):
    monkeypatch.setattr(seeds, "_HITS_AT_ONCE", 7)
    rng = np.random.default_rng(0)
    min_hits = [1, 2, 3, 3]
    spans = [1, 4, 6, 9]
    hashes = rng.integers(12, size=400, dtype=np.uint64)
    seeds_by_item = list(rng.integers(12, size=(4, 3), dtype=np.uint64))
    clusters = [
        pair
        for batch in seeds.SeedIndex(seeds_by_item, min_hits, spans).clusters(hashes)
        for pair in zip(*batch)
    ]
    assert sorted(clusters) == [
        (pos, item)
        for pos in range(len(hashes))
        for item, item_seeds in enumerate(seeds_by_item)
        if hashes[pos] in item_seeds
        and np.isin(hashes[pos : pos + spans[item]], item_seeds).sum() >= min_hits[item]
    ]


def replace_every_fourth_word(words):
    """Replace every fourth word, leaving at most three consecutive original words."""
    return ["other" if pos % 4 == 3 else word for pos, word in enumerate(words)]


def test_latent_search_recall_against_brute_force_on_large_benchmark(spark, small):
    corpus = [
        normalized(text).split()
        for (text,) in read_table_rows(small, "documents", "text")
    ]
    rng = random.Random(0)
    # Synthetic items: sampling words from a single text preserves its language and topic.
    item_sources = [words for words in corpus[300:] if len(set(words)) > 150]
    items = [
        rng.sample(rng.choice(item_sources), rng.randint(24, 59)) for _ in range(4000)
    ]
    texts = [
        doc[: n % 50] + replace_every_fourth_word(items[n]) + doc[n % 50 : 90]
        for n, doc in enumerate(corpus[:300])
    ]

    def contains_item(words, item):
        return any(
            lcs_length(item, words[start : start + len(item)]) >= 0.75 * len(item)
            for start in range(len(words))
        )

    expected = {
        (doc_id, item_id)
        for doc_id, (words, word_set) in enumerate(zip(texts, map(set, texts)))
        for item_id, item in enumerate(items)
        if sum(map(word_set.__contains__, item)) >= 0.75 * len(item)
        and contains_item(words, item)
    }
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    benchmark = create_local_df(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )
    matches = find_benchmark_items(
        docs, benchmark, criteria=MatchCriteria(searches=(LATENT,))
    )
    pairs = set(map(tuple, matches.select("doc_id", "item_id").collect()))
    assert len(expected) >= 300 and pairs <= expected
    assert len(pairs) >= 0.95 * len(expected)


def test_found_by_lists_matching_search_methods(spark):
    long_item = generate_random_text("long", 60).split()
    short_item = generate_random_text("short", 5)
    filler = generate_random_text("filler", 48)
    # Keep most of the item, including its suffix, in fragments too short to match as excerpts.
    fragmented = [
        word if pos % 15 >= 5 else "other" for pos, word in enumerate(long_item)
    ]
    quotes = [
        " ".join(long_item),
        " ".join(fragmented),
        " ".join(long_item[10:25]),
        short_item,
        "",
    ]
    docs = documents(
        spark, [(n, f"{filler} {quote} {filler}") for n, quote in enumerate(quotes)]
    )
    benchmark = create_local_df(
        spark, [(1, " ".join(long_item)), (2, short_item)], "item_id long, text string"
    )
    expected = [[EXCERPT, LATENT], [LATENT], [EXCERPT], [RARE_WORDS], []]
    assert_rows(
        mark_contaminated(docs, benchmark).select("doc_id", "found_by"),
        enumerate(expected),
    )


def test_ivf_index_maintains_recall_with_sublinear_comparisons():
    rng, scan_fractions = np.random.default_rng(0), []
    for count in (1000, 16_000):
        unit_vectors, noise = (
            normalize_rows(rng.standard_normal((n, 96), np.float32))
            for n in (count, 500)
        )
        query_vectors, index = normalize_rows(
            unit_vectors[:500] + 0.8 * noise
        ), IVFIndex.build(unit_vectors)
        expected = set(zip(*np.nonzero(query_vectors @ unit_vectors.T >= 0.6)))
        approximate, exhaustive = (
            {
                pair
                for batch in ivf.close_pairs(query_vectors, 0.6)
                for pair in zip(*batch)
            }
            for ivf in (
                index,
                IVFIndex.build(unit_vectors, IVFConfig(cells_per_root=0)),
            )
        )
        assert approximate <= expected == exhaustive and len(approximate) >= 0.9 * len(
            expected
        )
        scan_fractions.append(
            sum(
                len(cell_queries) * len(cell_members)
                for cell_queries, cell_members in index.visits(query_vectors)
            )
            / (500 * count)
        )
    assert scan_fractions[1] < scan_fractions[0] / 3


@given(
    st.lists(st.integers(0, 5), max_size=30),
    st.lists(st.integers(0, 7), max_size=30),
    st.integers(-5, 35),
)
@settings(deadline=None)
def test_shared_word_count_is_upper_bound_on_lcs_length(a, b, start):
    spans = WordSpans.between(
        np.array(a + b, np.uint64), np.array([0, len(a), len(a + b)])
    )
    window = b[max(start, 0) : start + 9]
    [n_shared] = shared_words_upper_bound(
        spans.take([0]), spans.take([1]).cut(start, start + 9)
    )
    assert n_shared == sum(word in window for word in a) >= lcs_length(a, window)


def test_aligned_words_upper_bound_matches_brute_force():
    rng = np.random.default_rng(0)
    span = 7
    max_edits = 2
    (a, b), (i, j) = rng.integers(9, size=(2, 100), dtype=np.uint64), rng.integers(
        span, 100 - span, size=(2, 300)
    )

    def max_aligned_words(source, target):
        matched = [
            word in target[max(pos - max_edits, 0) : pos + max_edits + 1]
            for pos, word in enumerate(source)
        ]
        return max(sum(matched[start : start + span]) for start in range(span))

    window_pairs = [
        (a[x - span + 1 : x + span], b[y - span + 1 : y + span]) for x, y in zip(i, j)
    ]
    assert aligned_words_upper_bound(a, i, b, j, span, max_edits).tolist() == [
        min(max_aligned_words(x, y), max_aligned_words(y, x)) for x, y in window_pairs
    ]


def test_latent_space_fit_uses_every_document_in_large_corpus(spark):
    texts = [f"own{n} " + "common " * 12_000 for n in range(200)]
    space = LatentSpace.fit(
        documents(spark, list(enumerate(texts))), documents(spark, []), rank=4
    )
    terms = Words.normalized(pa.array([f"own{n}" for n in range(200)])).hashes() & (
        N_HASHED_TERMS - 1
    )
    assert space.term_vectors[terms].any(axis=1).all()


def test_latent_space_fit_has_bounded_peak_memory(spark):
    docs = documents(spark, [(n, generate_random_text(n, 100)) for n in range(30)])
    tracemalloc.start()
    try:
        space = LatentSpace.fit(docs, docs)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 6 * space.term_vectors.nbytes
