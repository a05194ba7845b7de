"""Gaussian naive Bayes and ridge logistic regression over rows with a dense ``vector`` and a ``label``."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.scalars import TOLERANCE
from millrace.operators.models.logistic import fit_newton_raphson
from millrace.runtime import collect_bounded, create_local_df

MAX_PARAMETERS = 5_000_000
# Fraction of the largest feature variance that is added to all variances to keep them nonzero.
_VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True)
class VectorClassifier:
    """A classifier stored as a DataFrame with one row per class, or none if the training data is empty or degenerate.

    Up to a constant, the log probability of a ``label`` for a vector x is
    ``bias + sum(weights * x - precisions * (x - centre) ** 2 / 2)``.
    """

    classes: DataFrame

    @classmethod
    def _of(cls, train: DataFrame, rows: list[tuple]) -> Self:
        array_fields = ", ".join(
            f"{name} array<double>" for name in ("weights", "centre", "precisions")
        )
        return cls(
            create_local_df(
                train.sparkSession,
                rows,
                f"label {dict(train.dtypes)['label']}, bias double, {array_fields}",
            )
        )

    @classmethod
    def naive_bayes(cls, train: DataFrame) -> Self:
        """Fit Gaussian naive Bayes, modelling each feature as normally distributed within a class.

        Variances use Spark's numerically stable aggregate. MLlib subtracts squared means, which causes rounding
        error as large as the smoothing term for near-constant features.
        """
        exploded = train.select(
            "label",
            F.posexplode(F.col("vector").cast("array<double>")).alias("dim", "x"),
        )
        moments = exploded.groupBy("label", "dim").agg(
            F.count("*"), F.avg("x"), F.var_pop("x")
        )
        moment_rows = sorted(collect_bounded(moments, MAX_PARAMETERS, "parameters"))
        labels = [row.label for row in moment_rows if row.dim == 0]
        if not labels:
            return cls._of(train, [])
        counts, means, variances = np.array([row[2:] for row in moment_rows]).T.reshape(
            3, len(labels), -1
        )
        shifted_means = means - means[0]
        total_variances = np.average(
            variances + (shifted_means - np.average(shifted_means, 0, counts)) ** 2,
            0,
            counts,
        )
        if not total_variances.any():
            return cls._of(train, [])
        variances += _VARIANCE_SMOOTHING * total_variances.max()
        biases = np.log(counts[:, 0]) - np.log(variances).sum(axis=1) / 2
        return cls._of(
            train, list(zip(labels, biases, np.zeros_like(means), means, 1 / variances))
        )

    @classmethod
    def logistic(cls, train: DataFrame) -> Self:
        """Fit logistic regression for at most two classes, minimising total log loss plus half the squared weights."""
        dims_by_label = dict(
            sorted(
                collect_bounded(
                    train.groupBy("label").agg(F.max(F.size("vector"))), 2, "classes"
                )
            )
        )
        zeros = np.zeros(max(dims_by_label.values(), default=0))
        rows = [(label, 0.0, zeros, zeros, zeros) for label in dims_by_label]
        if len(rows) == 2:
            positive_label = max(dims_by_label)
            design = train.select(
                (F.col("label") == positive_label).cast("int"), "vector"
            ).toDF("label", "features")
            coefficients, _, _ = fit_newton_raphson(design, len(zeros), ridge=1.0)
            rows[1] = (positive_label, coefficients[0], coefficients[1:], zeros, zeros)
        return cls._of(train, rows)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the most probable class as ``predicted``, with its ``probability``. Ties go to the smallest label."""
        label_type = dict(self.classes.dtypes)["label"]
        class_params = sorted(self.classes.collect())
        if not class_params:
            return df.selectExpr(
                "*",
                f"cast(NULL AS {label_type}) AS predicted",
                "double(NULL) AS probability",
            )
        labels, biases, weights, centres, precisions = map(np.array, zip(*class_params))

        @F.pandas_udf(f"predicted {label_type}, probability double")
        def predict_class(vectors: pd.Series) -> pd.DataFrame:
            x = np.stack(vectors).astype(np.float64)
            terms = (
                np.sum(w * x - p * (x - c) ** 2 / 2, axis=1)
                for w, c, p in zip(weights, centres, precisions)
            )
            scores = biases + np.column_stack(list(terms))
            scores -= scores.max(axis=1, keepdims=True)
            class_indices = np.argmax(scores > -TOLERANCE, axis=1)
            return pd.DataFrame(
                {
                    "predicted": labels[class_indices],
                    "probability": 1 / np.exp(scores).sum(axis=1),
                }
            )

        return df.withColumn("best", predict_class("vector")).select(
            *df.columns, "best.*"
        )

    def save(self, path: str) -> Self:
        """Write the model to a new Parquet dataset and return the reloaded copy."""
        self.classes.write.parquet(path)
        return self.load(self.classes.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(spark.read.parquet(path))
