import bisect
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import queries, queries_sql
from millrace.llm.automata import END, Automaton, lexsort_rows, build_symbol_table
from millrace.llm.collocations import PartitionConfig, PhraseCounts, find_collocations
from millrace.runtime import create_local_df
from tests.llm.support import documents
from tests.support import assert_matches_sql, assert_rows

WORDS = st.sampled_from([b"", b"a", b"ab", b"b", b"\xff"])
PATHS = st.lists(st.lists(WORDS, min_size=1, max_size=3).map(tuple), max_size=25)


def build_automaton(paths):
    symbols, _ = build_symbol_table(
        pa.array([word for path in paths for word in path], pa.binary())
    )
    rows = [[*map(symbols.to_pylist().index, path), END, END][:3] for path in paths]
    return Automaton.from_sorted(
        symbols, lexsort_rows(np.array(rows, np.int64).reshape(-1, 3).T)
    )


def prefix_counts(paths):
    return Counter(path[: n + 1] for path in paths for n in range(len(path)))


def extract_path_counts(automaton):
    decoded = (
        (zip(*(words.to_pylist() for words in columns)), counts)
        for columns, counts in automaton.entries()
    )
    return {
        path: count for paths, counts in decoded for path, count in zip(paths, counts)
    }


def minimize_and_round_trip(automaton):
    return Automaton.from_bytes(automaton.minimized().to_bytes())


def brute_force_collocations(rows, top_k, max_words, min_count):
    for lang in {lang for lang, _ in rows}:
        counts = Counter()
        for text in (
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
            for row_lang, text in rows
            if row_lang == lang
        ):
            for words in (
                re.findall(r"[^ \t]+", segment)
                for segment in re.split(r"[.,;:!?\n-\r]", text)
            ):
                for size in range(1, max_words + 1):
                    counts.update(zip(*(words[shift:] for shift in range(size))))
        total = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            " ".join(phrase): freq
            for phrase, freq in counts.items()
            if len(phrase) > 1 and freq >= min_count
        }
        scored = []
        for phrase, freq in candidates.items():
            superphrase_counts = (
                n
                for other, n in candidates.items()
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if not any(2 * n >= freq for n in superphrase_counts):
                words = tuple(phrase.split(" "))
                split_counts = [
                    (counts[words[:split]], counts[words[split:]])
                    for split in range(1, len(words))
                ]
                left, right = min(
                    split_counts,
                    key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        phrase,
                        freq,
                        left,
                        right,
                        total,
                        10**6 * freq * freq // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))


@given(
    st.lists(PATHS, min_size=1, max_size=4),
    st.lists(st.tuples(WORDS, WORDS, WORDS), max_size=5),
    PATHS,
)
@settings(deadline=None, max_examples=300)
def test_automaton_operations_match_counter(shards, bounds, query_paths):
    counts, bounds = prefix_counts(
        [path for paths in shards for path in paths]
    ), sorted(bounds)
    merged = Automaton.union(
        [minimize_and_round_trip(build_automaton(paths)) for paths in shards]
    )
    assert extract_path_counts(merged) == counts
    partition_entries = [
        (n, *entry)
        for n, partition in merged.split(bounds)
        for entry in extract_path_counts(minimize_and_round_trip(partition)).items()
    ]
    assert sorted(partition_entries) == sorted(
        (bisect.bisect_right(bounds, path), path, count)
        for path, count in counts.items()
    )
    frequent = minimize_and_round_trip(merged.pruned(2))
    assert extract_path_counts(frequent) == {
        path: count for path, count in counts.items() if count >= 2
    }
    expected = {
        path: counts[path] for path in prefix_counts(query_paths) if counts[path] >= 2
    }
    assert (
        extract_path_counts(frequent.compose(build_automaton(query_paths))) == expected
    )


def test_minimization_merges_common_suffixes():
    trie = build_automaton(
        [(bytes([first]), b"x", last) for first in range(50) for last in (b"y", b"z")]
    )
    assert (trie.n_arcs, trie.minimized().n_arcs) == (200, 53)


def test_lexsort_handles_rows_too_wide_for_one_sort_key():
    rows = np.random.default_rng(0).integers(-1, 3, (500, 5)) * 2**29
    rows[rows < 0] = END
    assert np.column_stack(lexsort_rows(rows.T)).tolist() == sorted(rows.tolist())


def test_corpus_matches_sql(spark, small):
    assert_matches_sql(
        queries.phrase_collocations(spark, small), queries_sql.COLLOCATIONS_SQL, small
    )


@pytest.mark.parametrize(
    "max_words, layout",
    [
        (3, PartitionConfig()),
        (4, PartitionConfig(shard_bytes=3000, range_bytes=900, fan_out=4)),
    ],
)
def test_edge_case_rows_match_brute_force_with_single_or_multiple_shuffles(
    spark, max_words, layout
):
    rng = random.Random(0)
    words = ["Of the", "of the", "of the", "a", "a\x01", "É", "é", "𝒳", "￿", "x\xa0y"]
    words += ["new york city", "\x00", "w" * 40]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\x0b", "?!"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(120)
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        (200, None),
        (201, ""),
        (202, " . "),
        (203, "la " * 50),
    ]
    lang_rows = [
        ("und" if n is None else ["und", "", "two words"][n % 3], text)
        for n, text in rows
    ]
    lang = F.expr("get(array(NULL, '', 'two words'), int(doc_id % 3))")
    result = find_collocations(
        documents(spark, rows),
        lang,
        top=60,
        max_words=max_words,
        min_count=3,
        layout=layout,
    )
    assert_rows(result, brute_force_collocations(lang_rows, 60, max_words, 3))


def test_score_does_not_overflow_int64_on_long_text(spark):
    n = 3_200_000
    result = find_collocations(
        documents(spark, [(1, "a b." * n + "a.b.b")]), F.col("lang")
    )
    assert 10**6 * n * n > 2**63
    assert_rows(
        result,
        [
            (
                "und",
                1,
                "a b",
                n,
                n + 1,
                n + 2,
                2 * n + 3,
                10**6 * n * n // ((n + 1) * (n + 2)),
            )
        ],
    )


def test_skewed_bigram_is_split_across_ranges_and_counted_correctly(spark):
    docs = documents(
        spark,
        [(n, ". ".join(f"of the w{n}x{k}" for k in range(40))) for n in range(50)],
    )
    counts = PhraseCounts.build(
        docs, F.lit("en"), layout=PartitionConfig(range_bytes=1000)
    )
    assert sum(bound[1:3] == (b"of", b"the") for bound in counts.bounds.value) >= 3
    lookup_keys = [
        ("en", "of the"),
        ("en", "of the"),
        ("en", "w7x7"),
        ("en", "the of"),
        ("fr", "of"),
        ("en", None),
    ]
    result = counts.look_up(
        create_local_df(spark, lookup_keys, "lang string, phrase string")
    )
    assert_rows(
        result.filter("phrase NOT IN ('', 'of', 'the')"),
        [("en", "of the", 2000), ("en", "w7x7", 1)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_tables_without_words_have_no_phrases(spark, rows):
    assert find_collocations(documents(spark, rows), F.col("lang")).count() == 0
