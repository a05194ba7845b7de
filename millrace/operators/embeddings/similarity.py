"""Batch similarity and analogy queries over word vectors.

``word_vectors`` contains each ``word``, its raw ``vector`` and its normalized ``unit`` vector. Queries have a
``query_id`` and store their words in array columns.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import vectors
from millrace.functions.scalars import ColumnOrName, is_finite
from millrace.operators.embeddings.index import CosineScorer, VectorIndex
from millrace.operators.embeddings.products import CosMulScorer
from millrace.operators.joins import attach
from millrace.runtime import materialize

METHODS = ("add", "multiply")

# A sum of unit vectors with a norm below this tolerance is treated as zero.
_ZERO_NORM_TOLERANCE = 1e-12
_COSINE_TIE_TOLERANCE = 1e-6
_TARGET_NORM_RANGE = 1e-9, sys.float_info.max
_KNOWN_WORDS_EXPR = "sort_array(collect_list(IF(vector IS NULL, NULL, struct(position, word, vector)))) AS known"


def look_up(
    queries: DataFrame,
    words: ColumnOrName,
    word_vectors: DataFrame,
    vector_col: str = "unit",
) -> DataFrame:
    """Add ``known``: the ``position``, ``word`` and ``vector`` of each query's in-vocabulary words, in order."""
    exploded = queries.select("*", F.posexplode_outer(words).alias("position", "word"))
    joined = attach(
        exploded,
        word_vectors.select("word", F.col(vector_col).alias("vector")),
        "word",
        "left",
    )
    return joined.groupBy(*queries.columns).agg(F.expr(_KNOWN_WORDS_EXPR))


def _total(vector_array: ColumnOrName) -> Column:
    """Return the element-wise sum of an array of vectors, or null if the array is empty."""
    return F.aggregate(
        vector_array,
        F.transform(F.get(vector_array, 0), lambda _: F.lit(0.0)),
        vectors.add_vectors,
    )


def set_similarity(queries: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Add ``n_known`` and the ``cosine`` between the mean raw vectors of the word lists ``left`` and ``right``.

    Single-word lists give pairwise similarity. The cosine is null if any word is out of vocabulary.
    """
    resolved = look_up(queries, F.concat("left", "right"), word_vectors, "vector")
    sums = resolved.withColumns(
        {
            "left_sum": _total(
                F.expr("filter(known, term -> term.position < size(left)).vector")
            ),
            "right_sum": _total(
                F.expr("filter(known, term -> term.position >= size(left)).vector")
            ),
        }
    )
    cosine = F.when(
        F.expr("size(known) = size(left) + size(right)"),
        vectors.cosine("left_sum", "right_sum"),
    )
    return sums.select(
        *queries.columns, F.size("known").alias("n_known"), cosine.alias("cosine")
    )


def find_outlier_word(queries: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return the ``odd_word`` furthest from the mean of each query's in-vocabulary ``words``, with its ``cosine``."""
    resolved = look_up(queries, "words", word_vectors).filter("size(known) > 0")
    resolved = resolved.withColumn("centre", _total("known.vector"))
    cosines = F.transform(
        "known",
        lambda term: F.struct(
            term.word.alias("word"),
            vectors.cosine(term.vector, "centre").alias("cosine"),
        ),
    )
    scored = resolved.withColumn(
        "scored", F.when(vectors.norm("centre") > _ZERO_NORM_TOLERANCE, cosines)
    )
    outlier_expr = f"array_min(filter(scored, term -> term.cosine <= array_min(scored.cosine) + {_COSINE_TIE_TOLERANCE!r}))"
    return scored.withColumn("odd", F.expr(outlier_expr)).selectExpr(
        "query_id",
        "size(known) AS n_known",
        "odd.word AS odd_word",
        "odd.cosine AS cosine",
    )


def most_similar(
    queries: DataFrame, word_vectors: DataFrame, top: int = 10, method: str = "add"
) -> DataFrame:
    """Run :func:`most_similar_weighted` with weight 1 for ``positive`` words and -1 for ``negative`` words."""
    weights_expr = "concat(array_repeat(1D, size(positive)), array_repeat(-1D, size(negative))) AS weights"
    weighted = queries.selectExpr(
        "query_id", "concat(positive, negative) AS words", weights_expr
    )
    return most_similar_weighted(weighted, word_vectors, top, method)


def most_similar_weighted(
    queries: DataFrame, word_vectors: DataFrame, top: int = 10, method: str = "add"
) -> DataFrame:
    """Run :meth:`WordSearch.most_similar` on one row per query: ``words``, ``weights`` and an optional ``vector``."""
    terms = queries.selectExpr("query_id", "posexplode(words) AS (at, word)", "weights")
    terms = terms.selectExpr("query_id", "word", "get(weights, at) AS weight")
    if "vector" in queries.columns:
        terms = terms.unionByName(
            queries.select("query_id", "vector").dropna(), allowMissingColumns=True
        )
    return WordSearch.build(word_vectors).most_similar(terms, top, method)


@dataclass(frozen=True)
class WordSearch:
    """Exact similarity search over an ``index`` of normalized word vectors."""

    index: VectorIndex

    @classmethod
    def build(cls, word_vectors: DataFrame, **sizes: int) -> WordSearch:
        """Index all words, forwarding ``sizes`` to :meth:`VectorIndex.build`."""
        return cls(
            VectorIndex.build(
                word_vectors.selectExpr("word AS item_id", "unit AS vector"), **sizes
            )
        )

    def most_similar(
        self,
        terms: DataFrame,
        top: int = 10,
        method: str = "add",
        work_counter: Accumulator | None = None,
    ) -> DataFrame:
        """Return the ``top`` words for each query as ``query_id``, ``place``, ``word`` and ``score``.

        ``terms`` has one row per term: its ``query_id``, either a ``word`` or a raw ``vector``, and its ``weight``. The
        weight defaults to 1, or -1 if ``is_negative`` is true. Unused columns may be omitted.

        With ``add`` the score is the cosine to the weighted sum of the words' unit vectors and the raw vectors.
        ``multiply`` raises each term's similarity to its weight and multiplies them (Levy and Goldberg, 2014).
        A query's own words are excluded, and duplicate queries are searched once. A query returns no rows if it has an
        out-of-vocabulary word, an invalid vector or weight, or terms that cancel out.
        """
        if method not in METHODS:
            raise ValueError(
                f"unknown method {method!r}; choose from {', '.join(METHODS)}"
            )
        missing_cols = dict.fromkeys(
            {"word", "vector", "weight", "is_negative"} - set(terms.columns),
            F.lit(None),
        )
        raw_vector_expr = (
            "IF(word IS NULL, cast(vector AS array<double>), NULL) AS vector"
        )
        term_expr = f"struct(string(word) AS word, {raw_vector_expr}, coalesce(double(weight), IF(is_negative, -1D, 1D)) AS weight)"
        grouped_terms = (
            terms.withColumns(missing_cols)
            .groupBy("query_id")
            .agg(F.expr(f"sort_array(collect_list({term_expr})) AS terms"))
        )
        all_queries = materialize(grouped_terms)
        distinct_queries = materialize(
            all_queries.groupBy("terms").agg(F.min("query_id").alias("first_id"))
        )

        resolved = self._with_vectors(
            distinct_queries.selectExpr("first_id AS query_id", "terms")
        )
        common_cols = "query_id", F.col("known.word").alias("excluded")
        if method == "add":
            scaled = F.expr(
                "zip_with(vectors, weights, (vector, weight) -> transform(vector, x -> x * weight))"
            )
            targets = resolved.withColumn("target", _total(scaled)).filter(
                vectors.norm("target").between(*_TARGET_NORM_RANGE)
            )
            queries = targets.select(
                *common_cols, vectors.unit("target").alias("vector")
            )
            scorer_cls = CosineScorer
        else:
            nonzero_queries = resolved.filter(
                F.forall("vectors", lambda vector: vectors.is_nonzero(vector))
            )
            unit_vectors = F.transform(
                "vectors", lambda vector: vectors.unit(vector)
            ).alias("units")
            queries = nonzero_queries.select(*common_cols, unit_vectors, "weights")
            scorer_cls = CosMulScorer
        neighbors = self.index.nearest(
            materialize(queries), top, scorer_cls, work_counter
        )
        results = neighbors.selectExpr(
            "query_id AS first_id", "place", "item_id AS word", "score"
        )
        return attach(
            attach(all_queries, distinct_queries, "terms"), results, "first_id"
        ).drop("terms", "first_id")

    def _with_vectors(self, queries: DataFrame) -> DataFrame:
        """Keep queries whose ``terms`` are all valid and add their ``vectors`` and ``weights``, word terms first."""
        dims = self.index.cones.centres.shape[1] if self.index.cones else 0
        # Join only word terms to avoid skew: raw vectors have a null join key and would all land in one partition.
        word_terms = queries.selectExpr(
            "query_id", "posexplode(terms.word) AS (position, word)"
        ).dropna(subset="word")
        unit_vectors = attach(
            word_terms, self.index.items.selectExpr("item_id AS word", "vector"), "word"
        )
        by_query = queries.unionByName(unit_vectors, allowMissingColumns=True).groupBy(
            "query_id"
        )
        with_known_words = by_query.agg(
            F.first("terms", ignorenulls=True).alias("terms"), F.expr(_KNOWN_WORDS_EXPR)
        )
        raw_terms_expr = "filter(terms, term -> term.word IS NULL)"
        weights_expr = f"concat(transform(known, term -> terms[term.position].weight), {raw_terms_expr}.weight) AS weights"
        resolved = with_known_words.selectExpr(
            "*",
            f"concat(known.vector, {raw_terms_expr}.vector) AS vectors",
            weights_expr,
        )
        has_valid_vectors = F.forall(
            "vectors", lambda vector: vectors.is_valid_vector(vector, dims)
        )
        has_finite_weights = F.forall("weights", lambda weight: is_finite(weight))
        return resolved.filter(
            has_valid_vectors
            & has_finite_weights
            & (F.size("vectors") == F.size("terms"))
        )


def analogy_accuracy(
    questions: DataFrame, word_vectors: DataFrame, method: str = "add"
) -> DataFrame:
    """Compute analogy accuracy per ``section``, plus an overall row flagged ``is_total``.

    ``words`` holds ``a b c d``, where ``d`` is the expected answer. Questions with an out-of-vocabulary word are
    skipped. A question with no prediction counts as incorrect.
    """
    valid_questions = materialize(
        look_up(questions, "words", word_vectors)
        .filter("size(known) = 4")
        .drop("known")
    )
    queries = valid_questions.selectExpr(
        "query_id", "slice(words, 2, 2) AS positive", "slice(words, 1, 1) AS negative"
    )
    predictions = valid_questions.join(
        most_similar(queries, word_vectors, 1, method), "query_id", "left"
    )
    counts = F.count("*").alias("n_questions"), F.expr(
        "count_if(word = words[3]) AS n_correct"
    )
    sections = materialize(predictions.groupBy("section").agg(*counts))
    total = sections.selectExpr(
        "true",
        "'total'",
        "coalesce(sum(n_questions), 0)",
        "coalesce(sum(n_correct), 0)",
    )
    summary = sections.selectExpr("false AS is_total", "*").union(total)
    return summary.withColumn("accuracy", F.try_divide("n_correct", "n_questions"))
