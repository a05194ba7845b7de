import bz2
import collections
import dataclasses
import gzip
import math
import random

import numpy as np
import pyarrow.compute as pc
import pytest
from millrace.plans import corpus_sql
from millrace.runtime import materialize, create_local_df
from millrace.sources import corpora
from tests.support import assert_rows, run_sql

DOCUMENT_SCHEMA = "doc_id long, tokens array<string>"


def load_vocabulary_and_tokens(tables):
    """Return the vocabulary word counts and each post's in-vocabulary tokens."""
    posts = dict(
        run_sql(
            f"SELECT post_id, tokens FROM ({corpus_sql.TOKENIZED_POSTS_SQL})", tables
        )[1]
    )
    counts = {
        word: n
        for word, n in collections.Counter(
            w for tokens in posts.values() for w in tokens
        ).items()
        if n >= 5
    }
    return counts, {
        post_id: [word for word in tokens if word in counts]
        for post_id, tokens in posts.items()
    }


def mean_cosine(left, right):
    """Return the mean pairwise cosine similarity, excluding self-pairs when both inputs are the same object."""
    a, b = (
        np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
        for vectors in (left, right)
    )
    cosines = a @ b.T
    return (
        cosines[~np.eye(len(a), dtype=bool)].mean() if left is right else cosines.mean()
    )


def sentiment_gap(rows, tables):
    """Return the mean cosine similarity among positive words minus their mean similarity to negative words."""
    lexicons = {
        name: set(entries)
        for name, entries in run_sql(
            "SELECT list_name, list(entry) FROM lookup_lines GROUP BY 1", tables
        )[1]
    }
    positive = [
        row.vector
        for row in rows
        if row.word in lexicons["positive"] - lexicons["negative"]
    ]
    negative = [
        row.vector
        for row in rows
        if row.word in lexicons["negative"] - lexicons["positive"]
    ]
    return mean_cosine(positive, positive) - mean_cosine(positive, negative)


@pytest.fixture(scope="module")
def two_topics(spark):
    """Build a corpus where even documents use a0-a9 and odd ones b0-b9. The last two have no in-vocabulary tokens."""
    rng = random.Random(0)
    rows = [
        (i, [f"{'ab'[i % 2]}{rng.randrange(10)}" for _ in range(20)])
        for i in range(300)
    ]
    return materialize(
        create_local_df(spark, [*rows, (300, ["rare"]), (301, [])], DOCUMENT_SCHEMA)
    )


def test_sentences_are_numbered_within_plain_compressed_and_split_files(
    spark, tmp_path
):
    lines = [f"Line {i}\tof  many" if i % 7 else "" for i in range(400)]
    content = "".join(f"{line}\n" for line in lines).encode()
    files = {
        "a b+c.txt": content,
        "b.gz": gzip.compress(content),
        "c.bz2": bz2.compress(content),
    }
    for name, file_bytes in files.items():
        (tmp_path / name).write_bytes(file_bytes)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    sentences = corpora.read_line_sentences(small_split_session, str(tmp_path))
    assert_rows(
        sentences.selectExpr("substring_index(file_path, '/', -1)", "tag", "tokens"),
        [
            (name, f"SENT_{i}", line.split())
            for name in files
            for i, line in enumerate(lines)
        ],
    )
