import hashlib
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.bpe import DEFAULT_TOKENIZER_FILE, BytePairCodec
from millrace.runtime import create_local_df
from tests.llm.support import documents, generate_random_text, read_table_rows
from tests.support import assert_rows, get_executed_plan


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_corpus_matches_reference_tokenizer(spark, tiny, library):
    encoded = [
        (doc_id, library.encode(text).ids)
        for doc_id, text in read_table_rows(tiny, "documents", "doc_id", "text")
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]
    assert_rows(queries.bpe_round_trip(spark, tiny), expected)


def test_edge_case_texts_match_reference_and_round_trip(
    spark, many_partitions, library
):
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ] + ["\N{ZERO WIDTH SPACE}"]
    fragments = [
        *whitespace,
        *" " * 12,
        *"\n\n\0'.!<|>é雨🙂ßà1a",
        "'s",
        "'ll",
        "It",
        "42",
        "<|endoftext|>",
    ]
    rng = random.Random(8)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 30)))) for n in range(2000)
    ]
    rows += [
        rows[5],
        (None, "no id"),
        (-1, None),
        (-2, generate_random_text(1, 500) * 200),
        (-3, "after a long one"),
    ]
    codec = BytePairCodec.load()
    decoded_df = codec.decode(codec.encode(documents(spark, rows), block_bytes=8000))
    assert_rows(
        decoded_df,
        [(doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows],
    )


def test_decoding_arbitrary_ids_matches_reference_without_shuffle(spark, library):
    rng = random.Random(2)
    rows = [(n, rng.choices(range(400), k=n)) for n in range(60)] + [
        (60, [50256, 99_999, 13]),
        (61, None),
    ]
    rows += [(62, list(range(50_257)) * 6), (63, [13])]
    decoded_df = BytePairCodec.load().decode(
        create_local_df(spark, rows, "doc_id long, ids array<int>").coalesce(1)
    )
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert_rows(
        decoded_df,
        [
            (doc_id, ids or [], library.decode(ids or [], skip_special_tokens=False))
            for doc_id, ids in rows
        ],
    )


def test_rejects_normalizing_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
