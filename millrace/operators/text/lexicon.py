"""Lexicon-based sentiment scoring by counting positive and negative words. Supports batch and streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.scalars import ColumnOrName
from millrace.runtime import materialize


def build_lexicon(positive_words: DataFrame, negative_words: DataFrame) -> DataFrame:
    """Return each distinct non-empty ``entry`` as a ``word`` with ``is_positive`` and ``is_negative`` flags.

    The result is materialised so that Spark knows its size and can broadcast it when it is small enough.
    """
    entries = positive_words.selectExpr("entry AS word", "true AS liked").union(
        negative_words.selectExpr("entry", "false")
    )
    flags = F.expr("any(liked) AS is_positive"), F.expr("any(NOT liked) AS is_negative")
    return materialize(entries.filter("word != ''").groupBy("word").agg(*flags))


def count_lexicon_hits(
    messages: DataFrame, text_col: str, lexicon: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Compute ``n_messages``, ``positive_hits`` and ``negative_hits`` for each group.

    Text is split on single spaces, and each token that exactly matches a lexicon word counts as a hit.
    """
    tokens = messages.select(
        "*", F.posexplode_outer(F.split(text_col, " ")).alias("position", "word")
    )
    flagged_tokens = tokens.join(lexicon, "word", "left")
    return flagged_tokens.groupBy(*group_cols).agg(
        F.expr("count_if(coalesce(position, 0) = 0) AS n_messages"),
        F.count_if("is_positive").alias("positive_hits"),
        F.count_if("is_negative").alias("negative_hits"),
    )
