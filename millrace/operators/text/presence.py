"""Binary text classifiers based on word-presence features.

Documents have ``doc_id`` and ``tokens`` columns. Training documents also have a boolean ``is_positive`` label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.scalars import TOLERANCE
from millrace.operators.ordering import with_row_numbers
from millrace.runtime import collect_bounded, materialize_counted, create_local_df

# A word must appear in a minimum fraction of a class's documents, so vocabulary size depends on document length
# rather than document count. Only logistic regression needs to collect the vocabulary to the driver.
MAX_LOGISTIC_FEATURES = 1_000_000

_MODEL_SCHEMA = "word string, weight double"


def _explode_distinct_words(documents: DataFrame) -> DataFrame:
    return documents.select(
        "*", F.explode_outer(F.array_distinct("tokens")).alias("word")
    ).drop("tokens")


@dataclass(frozen=True)
class DiscriminativeWords:
    """The ``words`` selected as features, with per-class document frequencies in ``positives`` and ``negatives``."""

    words: DataFrame
    n_words: int
    n_positive: int
    n_negative: int

    @classmethod
    def select(
        cls,
        train_df: DataFrame,
        stop_words: DataFrame,
        min_doc_percent: int = 1,
        min_ratio: float = 2,
    ) -> DiscriminativeWords:
        """Select words by document frequency, excluding any ``entry`` in ``stop_words``.

        A word must appear in at least ``min_doc_percent`` percent of either class's documents, and in at least
        ``min_ratio`` times as many documents of one class as of the other.
        """
        n_positive, n_negative = train_df.selectExpr(
            "count_if(is_positive)", "count_if(NOT is_positive)"
        ).first()
        doc_frequencies = (
            _explode_distinct_words(train_df)
            .groupBy("word")
            .agg(
                F.expr("count_if(is_positive) AS positives"),
                F.expr("count_if(NOT is_positive) AS negatives"),
            )
        )
        min_positives, min_negatives = (
            max(n * min_doc_percent // 100, 1) for n in (n_positive, n_negative)
        )
        candidates = doc_frequencies.filter(
            f"word IS NOT NULL AND (positives >= {min_positives} OR negatives >= {min_negatives}) "
            f"AND greatest(positives, negatives) >= {min_ratio} * least(positives, negatives)"
        )
        words, n_words = materialize_counted(
            candidates.join(stop_words.selectExpr("entry AS word"), "word", "left_anti")
        )
        return cls(words, n_words, n_positive, n_negative)

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return the sorted feature indices of the words ``present`` in each ``doc_id``.

        Indices are zero-based and assigned to the words in code point order.
        """
        indexed_words = with_row_numbers(self.words.select("word"), ["word"], "feature")
        doc_features = _explode_distinct_words(documents).join(
            indexed_words, "word", "left"
        )
        return doc_features.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("feature")).alias("present")
        )


@dataclass(frozen=True)
class WordPresenceModel:
    """A linear classifier whose positive-class log odds are ``intercept`` plus the ``weight`` of each ``word`` present.

    If either class had no training documents, the intercept is None and all predictions are null.
    """

    weights: DataFrame
    intercept: float | None

    @classmethod
    def naive_bayes(cls, features: DiscriminativeWords) -> WordPresenceModel:
        """Fit Bernoulli naive Bayes with add-one smoothing, reusing the document frequencies from feature selection."""
        n_positive = features.n_positive
        n_negative = features.n_negative
        log_ratios = features.words.selectExpr(
            "word",
            f"(positives + 1) / {n_positive + 2} AS p",
            f"(negatives + 1) / {n_negative + 2} AS q",
            "ln(p / q) AS present",
            "ln((1 - p) / (1 - q)) AS absent",
        )
        intercept = None
        if n_positive and n_negative:
            intercept = math.log(n_positive / n_negative) + (
                log_ratios.agg(F.sum("absent")).first()[0] or 0.0
            )
        return cls(
            log_ratios.selectExpr("word", "present - absent AS weight"), intercept
        )

    @classmethod
    def logistic(
        cls, features: DiscriminativeWords, train_df: DataFrame
    ) -> WordPresenceModel:
        """Fit L2-regularised logistic regression, minimising total log loss plus half the sum of squared weights."""
        vocabulary = sorted(
            row.word
            for row in collect_bounded(
                features.words, MAX_LOGISTIC_FEATURES, "features"
            )
        )
        if not (vocabulary and features.n_positive and features.n_negative):
            return cls.naive_bayes(features)
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "tokens", "features", binary=True
        )
        examples = vectorizer.transform(train_df).selectExpr(
            "features", "double(is_positive) AS label"
        )
        reg_param = 1 / (features.n_positive + features.n_negative)
        model = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=200
        ).fit(examples)
        weights = create_local_df(
            train_df.sparkSession,
            zip(vocabulary, model.coefficients.toArray()),
            _MODEL_SCHEMA,
        )
        return cls(weights, model.intercept)

    def log_odds(self, documents: DataFrame) -> DataFrame:
        """Score the documents, replacing ``tokens`` with a ``log_odds`` column."""
        passthrough_cols = [name for name in documents.columns if name != "tokens"]
        log_odds_expr = F.coalesce(F.sum("weight"), F.lit(0.0)) + F.lit(self.intercept)
        weighted_words = _explode_distinct_words(documents).join(
            self.weights, "word", "left"
        )
        return weighted_words.groupBy(*passthrough_cols).agg(
            log_odds_expr.alias("log_odds")
        )

    def save(self, path: str) -> WordPresenceModel:
        """Write the model to a new Parquet table and return it reloaded. The intercept row has a null ``word``."""
        spark = self.weights.sparkSession
        self.weights.union(
            create_local_df(spark, [(None, self.intercept)], _MODEL_SCHEMA)
        ).write.parquet(path)
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordPresenceModel:
        """Load a model written by :meth:`save`."""
        model_df = spark.read.schema(_MODEL_SCHEMA).parquet(path)
        return cls(
            model_df.filter("word IS NOT NULL"),
            model_df.filter("word IS NULL").first().weight,
        )


def with_predicted_polarity(scored_df: DataFrame) -> DataFrame:
    """Add a ``predicted`` polarity label based on ``log_odds``. Zero log odds are classified as negative."""
    prediction_expr = f"CASE WHEN log_odds > {TOLERANCE!r} THEN 'pos' WHEN log_odds IS NOT NULL THEN 'neg' END"
    return scored_df.withColumn("predicted", F.expr(prediction_expr))
