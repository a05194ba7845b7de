"""Tokenizers. Only ASCII whitespace counts as whitespace, so a non-breaking space does not split a token."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.scalars import ColumnOrName, as_column

WHITE_SPACE = " \t\n\x0b\f\r"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def pieces(text: ColumnOrName, min_length: int = 1) -> Column:
    """Return the whitespace-delimited tokens with at least ``min_length`` code points."""
    return F.regexp_extract_all(text, F.lit(rf"\S{{{min_length},}}"), 0)


def words(text: ColumnOrName, min_length: int = 3) -> Column:
    """Return lowercased tokens with at least ``min_length`` code points, preserving punctuation."""
    return F.transform(pieces(text, min_length), lambda token: F.lower(token))


def has_words(text: ColumnOrName, min_length: int = 3) -> Column:
    """Check whether :func:`words` would return any tokens. Use this in filters to avoid tokenizing twice."""
    return as_column(text).rlike(rf"\S{{{min_length}}}")


def parse_tagged_words(text: ColumnOrName) -> Column:
    """Extract ``word/tag`` tokens, lowercasing the word and truncating the tag to two letters.

    Tokens are dropped unless they have exactly one slash and an alphabetic truncated tag, which excludes punctuation.
    """
    tagged_tokens = F.filter(
        pieces(text), lambda token: token.rlike(r"^[^/]*/(\p{L}|\p{L}{2}[^/]*)\z")
    )
    return F.transform(
        tagged_tokens,
        lambda token: F.concat_ws(
            "/",
            F.lower(F.substring_index(token, "/", 1)),
            F.substring(F.substring_index(token, "/", -1), 1, 2),
        ),
    )


def chunk_array(tokens: ColumnOrName, size: int | Column) -> Column:
    """Split an array into chunks of ``size`` elements. The last may be shorter, and an empty array returns null."""
    starts = F.sequence(F.lit(1), F.size(tokens), F.lit(size))
    return F.when(
        F.size(tokens) > 0,
        F.transform(starts, lambda start: F.slice(tokens, start, size)),
    )


def join_as_string(values: ColumnOrName, separator: str = " ") -> Column:
    """Cast array elements to strings and join them with ``separator``."""
    return F.array_join(as_column(values).cast("array<string>"), separator)
