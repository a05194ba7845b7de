"""Import, export and query pretrained word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import vectors
from millrace.functions.text import pieces
from millrace.operators.embeddings import similarity
from millrace.operators.embeddings.neighbors import nearest_neighbors
from millrace.operators.joins import attach
from millrace.operators.ordering import with_row_numbers
from millrace.runtime import materialize, scratch_path
from millrace.sources import vector_files
from millrace.sources.files import read_entries
from millrace.sources.tables import (
    is_table,
    lines_of,
    load_list,
    read_table,
    write_tables,
)

DIMS = 32
ANALOGY_VOCABULARY = 30_000


def _load_pretrained_vectors(spark: SparkSession, tables: str) -> DataFrame:
    vector_lines = load_list(spark, tables, "vectors")
    count_lines = load_list(spark, tables, "counts")
    return vector_files.parse_word_vectors(vector_lines, DIMS, count_lines)


def _load_questions(spark: SparkSession, tables: str) -> DataFrame:
    return vector_files.parse_questions(load_list(spark, tables, "analogies"))


def _solve_analogies(spark: SparkSession, tables: str, method: str) -> DataFrame:
    """Solve 'a is to b as c is to ?' with b and c as positive terms and a as the negative term."""
    queries = _load_questions(spark, tables).selectExpr(
        "query_id", "slice(words, 2, 2) AS positive", "slice(words, 1, 1) AS negative"
    )
    unit_vectors = materialize(
        _load_pretrained_vectors(spark, tables).select("word", "unit")
    )
    return similarity.most_similar(
        queries, unit_vectors, method=method
    ).withColumnRenamed("query_id", "line_no")


def score_analogies(
    word_vectors: DataFrame,
    question_lines: DataFrame,
    vocabulary: int = ANALOGY_VOCABULARY,
    method: str = "add",
) -> DataFrame:
    """Compute analogy accuracy, restricting questions and answers to the ``vocabulary`` most frequent words."""
    ranked = with_row_numbers(
        word_vectors.select("word", "unit", "n_occurrences"),
        vector_files.frequency_sort_order(),
        "rank",
    )
    top_words = materialize(ranked.filter(F.col("rank") < vocabulary))
    return similarity.analogy_accuracy(
        vector_files.parse_sectioned_questions(question_lines), top_words, method
    )


def word_vectors_import(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count, vector norm, and first and last unit-vector components of each valid pretrained word."""
    return _load_pretrained_vectors(spark, tables).select(
        "word",
        "n_occurrences",
        vectors.norm("vector").alias("norm"),
        F.element_at("unit", 1).alias("unit_first"),
        F.element_at("unit", -1).alias("unit_last"),
    )


def word_vectors_rejected(spark: SparkSession, tables: str) -> DataFrame:
    """Return the invalid lines of the vector file with their rejection reasons."""
    return vector_files.rejected_lines(load_list(spark, tables, "vectors"), DIMS)


def word_vectors_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write the vectors and counts as text, most frequent word first, and return the vector file's lines."""
    export_dir = scratch_path(spark, "word-vectors")
    vector_files.write_word_vectors(
        _load_pretrained_vectors(spark, tables),
        DIMS,
        f"{export_dir}/vectors",
        f"{export_dir}/counts",
    )
    return read_entries(spark, f"{export_dir}/vectors").toDF("line_index", "line")


def word_similarities(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the cosine similarity between each question's first two words, and between its two word pairs."""
    comparisons = _load_questions(spark, tables).selectExpr(
        "query_id", "words", "explode(array(1, 2)) AS n"
    )
    word_sets = comparisons.selectExpr(
        "query_id", "n", "slice(words, 1, n) AS left", "slice(words, n + 1, n) AS right"
    )
    cosines = similarity.set_similarity(
        word_sets, _load_pretrained_vectors(spark, tables)
    )
    return cosines.groupBy(F.col("query_id").alias("line_no")).agg(
        F.max("n_known").alias("n_known"),
        F.min_by("cosine", "n").alias("pair_cosine"),
        F.max_by("cosine", "n").alias("set_cosine"),
    )


def most_similar_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact top 10 answers to each analogy by cosine similarity to b + c - a (3CosAdd)."""
    return _solve_analogies(spark, tables, "add")


def most_similar_words_cosmul(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact top 10 answers to each analogy by multiplicative similarity (3CosMul)."""
    return _solve_analogies(spark, tables, "multiply")


def most_similar_words_weighted(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact top 10 words by cosine similarity to each analogy's midpoint, c + (b - a) / 2."""
    weights = "array(-0.5, 0.5, 1.0) AS weights"
    queries = _load_questions(spark, tables).selectExpr(
        "query_id", "slice(words, 1, 3) AS words", weights
    )
    unit_vectors = materialize(
        _load_pretrained_vectors(spark, tables).select("word", "unit")
    )
    return similarity.most_similar_weighted(queries, unit_vectors).withColumnRenamed(
        "query_id", "line_no"
    )


def weighted_similarity_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact top 10 words for each variable-length query, with term weights -1, 1/2, 1/3 and so on.

    The last word is passed as a raw vector, so it is not normalized and may appear in the results.
    """
    pretrained = materialize(
        _load_pretrained_vectors(spark, tables).select("word", "vector", "unit")
    )
    lines = load_list(spark, tables, "analogies").filter("NOT startswith(entry, ': ')")
    queries = lines.select(
        F.col("line_no").alias("query_id"), pieces(F.lower("entry")).alias("words")
    )
    exploded = queries.selectExpr(
        "query_id", "size(words) - 1 AS last", "posexplode(words) AS (at, word)"
    )
    terms = attach(exploded, pretrained.drop("unit"), "word", "left").selectExpr(
        "query_id",
        "IF(at < last, word, NULL) AS word",
        "vector",
        "IF(at = 0, -1, 1 / (at + 1)) AS weight",
    )
    return (
        similarity.WordSearch.build(pretrained)
        .most_similar(terms)
        .withColumnRenamed("query_id", "line_no")
    )


def odd_word_out(spark: SparkSession, tables: str) -> DataFrame:
    """Find the outlier word in each question."""
    outliers = similarity.find_outlier_word(
        _load_questions(spark, tables), _load_pretrained_vectors(spark, tables)
    )
    return outliers.withColumnRenamed("query_id", "line_no")


def analogy_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the fraction of analogy questions answered correctly, per section and overall."""
    return score_analogies(
        _load_pretrained_vectors(spark, tables), load_list(spark, tables, "analogies")
    )


def nearest_words_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find the 10 approximate nearest neighbors of each word without an all-pairs comparison."""
    neighbors = nearest_neighbors(
        _load_pretrained_vectors(spark, tables).selectExpr(
            "word AS item_id", "unit AS vector"
        )
    )
    return neighbors.selectExpr(
        "query_id AS word", "place", "item_id AS neighbor", "score AS cosine"
    )


def run_vector_import(
    spark: SparkSession,
    source: str,
    output: str,
    counts: str | None = None,
    analogies: str | None = None,
) -> None:
    """Load word vectors from text or a table of lines, report rejected lines, and optionally score analogies."""

    def read_lines(location: str, name: str) -> DataFrame:
        return (
            lines_of(read_table(spark, location), name)
            if is_table(location)
            else read_entries(spark, location)
        )

    lines = read_lines(source, "vectors")
    dims = vector_files.parse_header_dims(lines)
    parsed = materialize(
        vector_files.parse_word_vectors(
            lines, dims, read_lines(counts, "counts") if counts else None
        )
    )
    write_tables(
        output,
        word_vectors=parsed,
        rejected_lines=vector_files.rejected_lines(lines, dims),
    )
    if analogies:
        write_tables(
            output,
            analogy_accuracy=score_analogies(
                parsed, read_lines(analogies, "analogies")
            ),
        )


def run_similar_words(
    spark: SparkSession,
    word_vectors: str,
    terms: str,
    output: str,
    top: int = 10,
    method: str = "add",
) -> None:
    """Run exact similarity search for a table of queries against word vectors written by vector-import.

    Each row of the table is one term: a query_id, a word or a raw vector, and optionally a weight or is_negative.
    """
    search_index = similarity.WordSearch.build(read_table(spark, word_vectors))
    write_tables(
        output, answers=search_index.most_similar(read_table(spark, terms), top, method)
    )
