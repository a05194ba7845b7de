"""Readers for text corpora with one document per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import has_words, pieces, words
from millrace.sources.files import read_numbered_lines

_LABELLED_NAME = r".*/(train|test)-(pos|neg)(\.[^/]*)?(/[^/]*)?\z"


def read_labelled_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """``split_name``, ``polarity`` and ``tokens`` of every line with tokens in UTF-8 files like ``train-pos.txt``.

    Each of the four names may have any extension or none, and may be a folder of parts.
    """
    lines = spark.read.text(f"{corpus_dir}/{{train,test}}-{{pos,neg}}*")
    labelled = lines.select(
        F.regexp_extract("_metadata.file_path", _LABELLED_NAME, 1).alias("split_name"),
        F.regexp_extract("_metadata.file_path", _LABELLED_NAME, 2).alias("polarity"),
        "value",
    )
    valid_lines = labelled.filter((F.col("split_name") != "") & has_words("value"))
    return valid_lines.select("split_name", "polarity", words("value").alias("tokens"))


def read_line_sentences(spark: SparkSession, path: str) -> DataFrame:
    """Read plain, gzip or bzip2 text as ``file_path``, a ``tag`` based on the per-file line number, and ``tokens``."""
    return read_numbered_lines(spark, path).select(
        "file_path",
        F.expr("concat('SENT_', line_no) AS tag"),
        pieces("line").alias("tokens"),
    )
