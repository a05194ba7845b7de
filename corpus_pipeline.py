"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, including any extra ones. Every stage accepts an empty
DataFrame.

    python corpus_pipeline.py path/to/tables path/to/new/output
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe import BytePairCodec
from millrace.llm.decontamination import remove_contaminated
from millrace.llm.line_dedup import deduplicate_lines
from millrace.llm.near_dedup import (
    remove_near_duplicates_by_original_text,
    remove_near_duplicates,
)
from millrace.llm.quality import remove_low_quality
from millrace.llm.queries import document_site_columns, read
from millrace.runtime import materialize, release, session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return remove_low_quality(
        docs, read(spark, sf_dir, "labels"), **document_site_columns()
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents containing only duplicate lines are dropped. Null text stays null, rows with a null ID are
    unchanged, and duplicate rows receive the same edits.
    """
    return deduplicate_lines(docs, min_line_chars=1).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of duplicate rows, exact duplicates and near-duplicates.

    Documents are compared first on their original text in ``documents``, before line deduplication, and then on
    their current text. Null text is treated as empty, and all texts without words form one cluster.
    """
    return remove_near_duplicates(
        remove_near_duplicates_by_original_text(docs, read(spark, sf_dir, "documents"))
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item. Rows with null text are kept."""
    return remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, decoded ``text`` and ``n_tokens`` for each row. Null text has no tokens."""
    return (
        BytePairCodec.load()
        .round_trip(docs)
        .withColumn("n_tokens", F.size("ids").cast("long"))
    )


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
