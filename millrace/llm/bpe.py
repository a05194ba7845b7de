"""Byte-level BPE encoding of deduplicated words, and decoding with a broadcast vocabulary.

BPE never merges across pre-tokenizer boundaries, so a word has the same token IDs in any context. Texts are split
at these boundaries, the words are bucketed by hash, each distinct word is encoded once, and the IDs are joined
back to the word positions. Decoding joins the IDs to the vocabulary table. That table is bounded in size and
broadcast, so the join runs map-side, preserves token order and needs no regrouping.
"""

from __future__ import annotations

import itertools
import json
import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from millrace.functions.arrow import release_unused_memory, to_numpy
from millrace.llm.arrays import (
    counts_to_offsets,
    from_list_array,
    from_binary_array,
    run_offsets,
    to_list_array,
)
from millrace.llm.blocks import (
    BLOCK_BYTES,
    WORD_REQUEST_SCHEMA,
    Block,
    BlockTable,
    Splitter,
    choose_bucket_count,
    get_response_indices,
    unpack_word_requests,
    build_word_requests,
)
from millrace.llm.corpus import select_texts
from millrace.llm.words import WHITESPACE

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_PIECES = 1_000_000

# Non-ASCII characters that the pre-tokenizer regex may treat as whitespace.
_UNICODE_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_WORDS_PER_CALL = 4096
_WORDS_PER_BATCH = 100_000
_IDS_PER_JOIN = 500_000
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE tokenizer, configured by a JSON ``definition`` in the ``tokenizers`` library format."""

    definition: dict

    @classmethod
    def load(cls, path: str | None = None) -> BytePairCodec:
        """Load a tokenizer file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

        Executors do not need the file. Truncation and padding are disabled. Tokenizers that encode a word
        differently depending on its context are rejected.
        """
        definition = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_text("utf-8")
        )
        pre_tokenizer = definition["pre_tokenizer"] or {}
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        if (
            definition["normalizer"]
            or model.get("type") != "BPE"
            or model.get("dropout")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                "only plain byte-level BPE tokenizers can be applied word by word"
            )
        if len(model["vocab"]) + len(added_tokens) > MAX_PIECES:
            raise ValueError(f"more than {MAX_PIECES} pieces")
        return cls(definition | {"truncation": None, "padding": None})

    def encode(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for every row, including duplicates and rows with a null ``doc_id``.

        Null or empty text produces no tokens. Special tokens are not added, but are recognized in the text.
        Texts are never truncated. Other columns are ignored, and empty input produces no rows.
        """
        return self._encode(docs, block_bytes, lambda ids: {}, _ENCODED_SCHEMA)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and the decoded ``text`` for every row.

        Null ``ids`` are treated as empty, unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(self.pieces())

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "text", _decode_token_ids(batch["ids"], broadcast_vocab.value)
                )

        normalized_df = encoded_df.selectExpr(
            "CAST(doc_id AS long)", "coalesce(CAST(ids AS array<int>), array()) AS ids"
        )
        return normalized_df.mapInArrow(decode_batches, _DECODED_SCHEMA)

    def round_trip(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Fuse :meth:`encode` and :meth:`decode` to avoid transferring the token IDs to Python a second time."""
        broadcast_vocab = docs.sparkSession.sparkContext.broadcast(self.pieces())
        return self._encode(
            docs,
            block_bytes,
            lambda ids: {"text": _decode_token_ids(ids, broadcast_vocab.value)},
            _DECODED_SCHEMA,
        )

    def pieces(self) -> pa.Table:
        """Return the vocabulary as a table of token ``id`` and ``piece`` bytes, with at most ``MAX_PIECES`` rows."""
        # A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to code points from U+0100.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        non_printable = sorted(set(range(256)) - set(printable))
        char_to_byte = {chr(byte): byte for byte in printable} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        id_to_token = self._names()
        token_bytes = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in id_to_token.values()
        ]
        return pa.table({"id": pa.array(id_to_token, pa.int32()), "piece": token_bytes})

    def _encode(
        self,
        docs: DataFrame,
        block_bytes: int,
        derive_columns: Callable[[pa.Array], dict],
        schema: str,
    ) -> DataFrame:
        corpus = BlockTable.of(select_texts(docs), self._cutter(), block_bytes)
        n_buckets = choose_bucket_count(docs.sparkSession, corpus.n_entries)
        broadcast_definition = docs.sparkSession.sparkContext.broadcast(
            json.dumps(self.definition)
        )
        unsigned_dtype, signed_dtype, sql_type = (
            ("u2", "i2", "short") if max(self._names()) < 2**16 else ("u4", "i4", "int")
        )

        def encode_bucket(requests: pa.Table) -> pa.Table:
            release_unused_memory()
            words, request_offsets = unpack_word_requests(requests)
            dict_encoded = words.dictionary_encode()
            ids_by_word = _encode_words(
                Tokenizer.from_str(broadcast_definition.value), dict_encoded.dictionary
            )
            ids, offsets = from_list_array(ids_by_word.take(dict_encoded.indices))
            list_columns = to_list_array(
                ids.astype(signed_dtype), offsets[request_offsets]
            ), to_list_array(np.diff(offsets).astype(np.int32), request_offsets)
            return pa.table(
                [requests["block"], requests["bucket"], *list_columns],
                ["block", "bucket", "ids", "lengths"],
            )

        def assemble_documents(block: Block, responses: pa.Table) -> dict:
            responses = responses.sort_by("bucket")
            flat_ids = (
                from_list_array(responses["ids"])[0]
                .view(unsigned_dtype)
                .astype(np.int32)
            )
            encoded_words = to_list_array(
                flat_ids, counts_to_offsets(from_list_array(responses["lengths"])[0])
            )
            ids_by_entry = encoded_words.take(
                get_response_indices(block.dictionary, n_buckets)
            )
            batches = []
            for chunk in block.parts(_WORDS_PER_BATCH):
                ids_by_position = ids_by_entry.take(chunk.slots)
                ids = to_list_array(
                    ids_by_position.values,
                    to_numpy(ids_by_position.offsets)[chunk.bounds],
                )
                batches.append(
                    {"doc_id": chunk.docs.field("doc_id"), "ids": ids}
                    | derive_columns(ids)
                )
            return {
                name: pa.chunked_array([columns[name] for columns in batches])
                for name in batches[0]
            }

        requests = corpus.map(
            lambda block: build_word_requests(block.dictionary, n_buckets),
            WORD_REQUEST_SCHEMA,
        )
        response_schema = (
            f"block long, bucket long, ids array<{sql_type}>, lengths array<int>"
        )
        responses = requests.groupBy("bucket").applyInArrow(
            encode_bucket, response_schema
        )
        return corpus.join(responses, assemble_documents, schema).drop("block")

    def _names(self) -> dict[int, str]:
        id_to_token = {
            token_id: token
            for token, token_id in self.definition["model"]["vocab"].items()
        }
        return id_to_token | {
            token["id"]: token["content"] for token in self.definition["added_tokens"]
        }

    def _cutter(self) -> Splitter:
        """Build a splitter that splits at whitespace after non-whitespace and at punctuation after a letter or digit.

        The pre-tokenizer regex always splits at these positions. Its other boundaries are left to the tokenizer.
        """
        whitespace_bytes = list(WHITESPACE.encode())
        split_table = np.zeros((256, 256), bool)
        split_table[:, whitespace_bytes] = True
        split_table[whitespace_bytes] = False
        split_table[
            np.ix_(
                list((string.ascii_letters + string.digits).encode()),
                list(string.punctuation.encode()),
            )
        ] = True
        for token in self.definition["added_tokens"]:
            token_bytes = list(token["content"].encode())
            split_table[token_bytes[:-1], token_bytes[1:]] = False
        is_unicode_space_suffix = np.zeros(256 * 256, bool)
        is_unicode_space_suffix[
            [int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES]
        ] = True

        def mark_word_starts(data: np.ndarray) -> np.ndarray:
            byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
            is_start = split_table.take(byte_pairs)
            starts_after_non_ascii = np.flatnonzero(is_start & (byte_pairs >= 0x8000))
            is_start[starts_after_non_ascii] = ~is_unicode_space_suffix[
                byte_pairs[starts_after_non_ascii - 1]
            ]
            return is_start

        return mark_word_starts


def _encode_words(tokenizer: Tokenizer, words: pa.BinaryArray) -> pa.ListArray:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    texts, chunks = words.cast(pa.string()), []
    for start in range(0, len(texts), _WORDS_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            texts.slice(start, _WORDS_PER_CALL).to_pylist(), add_special_tokens=False
        )
        chunks.append(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )
    return pa.concat_arrays(chunks)


def _decode_token_ids(ids: pa.ListArray, vocab: pa.Table) -> pa.StringArray:
    """Hash-join the token IDs to the vocabulary and decode each row's concatenated bytes."""
    batch_offsets = run_offsets(to_numpy(ids.offsets)[:-1] // _IDS_PER_JOIN)
    texts = []
    for batch_start, batch_end in itertools.pairwise(batch_offsets):
        batch = ids[batch_start:batch_end]
        data, offsets = from_binary_array(
            vocab["piece"].take(pc.index_in(batch.flatten(), vocab["id"]))
        )
        spans = itertools.pairwise(
            offsets[counts_to_offsets(to_numpy(batch.value_lengths()))]
        )
        texts.append(
            pa.array(
                data[start:end].tobytes().decode(errors="replace")
                for start, end in spans
            )
        )
    return pa.concat_arrays(texts)
