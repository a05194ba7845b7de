import random

import pytest

from millrace.llm import queries, queries_sql
from millrace.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import documents, generate_random_text
from tests.support import assert_matches_sql, assert_rows


def brute_force_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words = text.split()
        ngrams = list(zip(*(words[shift:] for shift in range(window))))
        removed = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        yield doc_id, len(words), len(removed), " ".join(
            word for n, word in enumerate(words) if n not in removed
        )


def test_corpus_matches_sql(spark, small):
    assert_matches_sql(
        queries.substring_dedup(spark, small), queries_sql.REMAINING_WORDS_SQL, small
    )


@pytest.mark.parametrize(
    "window, alphabet", [(1, "abcdefghijklmnopqrstuvwxyz"), (6, "abcd"), (13, "ab")]
)
def test_anchors_with_many_contexts_match_brute_force_across_blocks(
    spark, many_partitions, window, alphabet
):
    rng = random.Random(window)
    ids = rng.sample(range(-(2**62), 2**62 - 1), 120)
    rows = [
        (doc_id, " ".join(rng.choices(alphabet, k=rng.randint(0, 70))))
        for doc_id in ids
    ]
    deduped_df = remove_duplicate_substrings(
        documents(spark, rows), window, block_bytes=700
    )
    assert_rows(
        deduped_df.selectExpr("doc_id", "n_words", "n_removed", "trim(text)"),
        brute_force_substring_dedup(rows, window),
    )


def test_edge_case_rows(spark):
    long_text = generate_random_text(1, 100_000)
    rows = [
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (2, " x\ta b\nc y  a b c"),
        (None, "a b c"),
        (None, "p q r"),
    ]
    rows += [
        (3, "p q r"),
        (4, None),
        (5, " \n"),
        (6, long_text),
        (7, f"own {long_text} end"),
        (8, "z z z"),
        (9, "z " * 500),
    ]
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows), window=3),
        [
            *[(1, 6, 0, [], "a b c a b c")] * 2,
            (2, 8, 6, [(1, 4), (5, 8)], " x\ty  "),
            (None, 3, 0, [], "a b c"),
            (None, 3, 0, [], "p q r"),
            (3, 3, 0, [], "p q r"),
            (4, 0, 0, [], ""),
            (5, 0, 0, [], " \n"),
            (6, 100_000, 0, [], long_text),
            (7, 100_002, 100_000, [(1, 100_001)], "own end"),
            (8, 3, 0, [], "z z z"),
            (9, 500, 500, [(0, 500)], ""),
        ],
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
