import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.arrays import HashIndex, mix64
from millrace.llm.blocks import Block, split_at_words
from millrace.llm.corpus import rebatch_by_bytes
from millrace.llm.words import Words

TEXTS = st.lists(st.text("ab\0é雨 \t\n\xa0", max_size=40), min_size=1, max_size=6)


def decode_words(words):
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.between_whitespace(pa.array(["sliced off", *texts, None])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts] + [[]]
    assert decode_words(words) == expected
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_normalized_words_ignore_case_and_punctuation():
    assert decode_words(Words.normalized(pa.array(["«ÉTÉ», x2—“Ok”。雨", "?!"]))) == [
        ["été", "x2", "ok", "雨"],
        [],
    ]


@given(TEXTS)
@settings(deadline=None)
def test_block_serialization_round_trips_texts(texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    (block,) = Block.read([Block.cut(batch, split_at_words).to_row()])
    segments = block.dictionary.take(block.slots).to_pylist()
    assert [
        b"".join(segments[start:end]).decode()
        for start, end in zip(block.bounds, block.bounds[1:])
    ] == texts


def test_rebatch_by_bytes_is_independent_of_input_batching():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (0, 500, 10, 3000, 0, 0, 700, 700)]}
    )
    from_single_batch = rebatch_by_bytes([batch], 1000)
    from_row_batches = rebatch_by_bytes(
        [batch[row : row + 1] for row in range(8)], 1000
    )
    assert (
        [len(part) for part in from_single_batch]
        == [len(part) for part in from_row_batches]
        == [4, 3, 1]
    )


def test_hash_index_finds_exactly_the_indexed_keys():
    hashes = mix64(np.arange(50_000))
    index = HashIndex(np.tile(hashes[::7], 2))
    match_indices, key_indices = index.find(hashes)
    assert (
        match_indices.tolist() == list(range(0, 50_000, 7))
        and (index.keys[key_indices] == hashes[match_indices]).all()
    )
    assert len(HashIndex(hashes[:0]).find(hashes)[0]) == 0
