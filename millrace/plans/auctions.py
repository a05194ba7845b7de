"""Auction analysis: logistic models of competitive bidding and regression of closing price on opening price."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.scalars import is_finite
from millrace.operators.bands import aggregate_band_matches
from millrace.operators.cleaning import first_failed_check
from millrace.operators.models.levels import (
    LevelMap,
    compute_level_rates,
    merge_similar_levels,
)
from millrace.operators.models.linear import gradient_descent
from millrace.operators.models.logistic import (
    LogisticFit,
    deviance_test,
    fit_logistic,
    overdispersion_test,
)
from millrace.operators.sampling import mark_exact_sample
from millrace.runtime import run_concurrently, materialize, create_local_df
from millrace.sources.delimited import read_csv
from millrace.sources.tables import SCHEMAS, is_table, load, read_table, write_tables

FACTORS = ["category", "currency", "end_day", "duration_days"]
NUMERIC_FEATURES = ["seller_rating", "close_price", "open_price"]
LABEL = "competitive"

_DEVIANCE_TEST_SCHEMA = {"deviance_gap": "double", "df": "int", "test_p": "double"}


def read_auctions(
    spark: SparkSession, source: str, single_line: bool = False
) -> DataFrame:
    """Read auctions from a table or from CSV files, validating CSV headers against the declared schema.

    Set ``single_line`` if no record spans multiple lines, so that large files can be split across tasks.
    """
    if is_table(source):
        return read_table(spark, source)
    return read_csv(spark, source, SCHEMAS["auctions"], multiline=not single_line)


def _build_validation_checks() -> dict[str, Column]:
    """Return the validation predicate for each column the models require, in schema order."""
    non_null_cols = [
        "category",
        "currency",
        "seller_rating",
        "duration_days",
        "end_day",
    ]
    return {
        **{name: F.col(name).isNotNull() for name in non_null_cols},
        "close_price": is_finite("close_price"),
        "open_price": is_finite("open_price"),
        LABEL: F.col(LABEL).isin(0, 1),
    }


def flag_invalid_auctions(auctions: DataFrame) -> DataFrame:
    """Add a ``problem`` column naming the first column that fails validation, or null for valid rows."""
    return auctions.withColumn(
        "problem", first_failed_check(_build_validation_checks())
    )


def complete(auctions: DataFrame) -> DataFrame:
    """Return the auctions that pass all validation checks."""
    for check in _build_validation_checks().values():
        auctions = auctions.filter(check)
    return auctions


def fit_full_model(auctions: DataFrame) -> LogisticFit:
    """Merge similar factor levels, then fit a logistic regression on all numeric features and merged levels."""
    indicators = LevelMap.learn(auctions, FACTORS, LABEL).indicators(drop_first=True)
    return fit_logistic(
        auctions, {name: F.col(name) for name in NUMERIC_FEATURES} | indicators, LABEL
    )


@dataclass(frozen=True)
class CompetitionStudy:
    """Valid auctions with their train/test ``subset``, and the three models fitted on the training set."""

    auctions: DataFrame
    models: dict[str, LogisticFit]

    def scores(self) -> DataFrame:
        """Return each model's probability per auction. Levels unseen in training are treated as the baseline."""
        probabilities = (
            model.probability().alias(f"p_{name}")
            for name, model in self.models.items()
        )
        return self.auctions.select("line_no", "subset", LABEL, *probabilities)

    def reports(self) -> dict[str, DataFrame]:
        """Return the coefficient tables, the reduced vs. full model deviance test, and the overdispersion test."""
        spark = self.auctions.sparkSession
        deviance_result = deviance_test(self.models["reduced"], self.models["full"])
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _DEVIANCE_TEST_SCHEMA.items()
        )
        return {
            **{
                f"{name}_coefficients": model.coefficients(spark)
                for name, model in self.models.items()
            },
            "deviance_test": create_local_df(spark, [deviance_result], schema),
            "overdispersion": overdispersion_test(
                self.auctions.filter("subset = 'train'"), LABEL
            ),
        }


def build_competition_study(
    auctions: DataFrame, train_share: float = 0.6, seed: int = 1
) -> CompetitionStudy:
    """Split valid auctions into train and test sets, and fit the full, single-predictor and reduced models.

    Level merges and models are learned from the training set only.
    """
    flagged_df = mark_exact_sample(
        complete(auctions),
        ["line_no"],
        lambda n: F.round(n * train_share),
        seed,
        "subset",
    )
    split_df = materialize(
        flagged_df.withColumn("subset", F.expr("IF(subset, 'train', 'test')"))
    )
    train_df = split_df.filter("subset = 'train'")
    full_model = fit_full_model(train_df)
    single_model, reduced_model = run_concurrently(
        auctions.sparkSession,
        lambda terms: fit_logistic(train_df, terms, LABEL),
        [full_model.strongest(), full_model.significant()],
    )
    return CompetitionStudy(
        split_df, {"full": full_model, "single": single_model, "reduced": reduced_model}
    )


def find_comparable_auctions(auctions: DataFrame, width: float = 0.05) -> DataFrame:
    """Match each valid auction to earlier ones with the same category and currency and a similar opening price.

    Opening prices must be within ``width``. Returns ``line_no``, ``n_matches``, ``last_match`` (line number of
    the latest match) and ``match_rate`` (fraction of matches that were competitive).
    """
    matches = aggregate_band_matches(
        complete(auctions),
        ["category", "currency"],
        "line_no",
        "open_price",
        width,
        LABEL,
    )
    return matches.selectExpr(
        "line_no", "n_matches", "last_match", "match_mean AS match_rate"
    )


def auction_competition_study(spark: SparkSession, tables: str) -> DataFrame:
    """Return each valid auction's train/test subset and the three models' probabilities of competitive bidding."""
    return build_competition_study(load(spark, tables, "auctions")).scores()


def auction_merged_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Return each factor level's rate of competitive auctions and the level it is merged into."""
    rates = compute_level_rates(
        complete(load(spark, tables, "auctions")), FACTORS, LABEL
    )
    return merge_similar_levels(rates).select(
        "factor", "level", "n", "rate", "merged_level"
    )


def auction_band_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count, latest line number and competitive rate of earlier comparable auctions per valid auction."""
    return find_comparable_auctions(load(spark, tables, "auctions"))


def auction_design_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Return all auctions with merged factor levels and their one-hot indicators concatenated into a string."""
    auctions = load(spark, tables, "auctions")
    level_map = LevelMap.learn(complete(auctions), FACTORS, LABEL)
    indicators = F.concat_ws("", *level_map.indicators().values())
    return level_map.recode(
        auctions.select("line_no", *FACTORS, indicators.alias("indicators"))
    )


def auction_logit_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return the coefficients of the full logistic model of competitive bidding."""
    return fit_full_model(complete(load(spark, tables, "auctions"))).coefficients(spark)


def auction_strongest_predictor(spark: SparkSession, tables: str) -> DataFrame:
    """Refit using only the full model's strongest predictor and return the coefficients."""
    auctions = complete(load(spark, tables, "auctions"))
    return fit_logistic(
        auctions, fit_full_model(auctions).strongest(), LABEL
    ).coefficients(spark)


def auction_reduced_model(spark: SparkSession, tables: str) -> DataFrame:
    """Refit on the significant predictors and return the coefficients with a deviance test against the full model."""
    auctions = complete(load(spark, tables, "auctions"))
    full_model = fit_full_model(auctions)
    reduced_model = fit_logistic(auctions, full_model.significant(), LABEL)
    deviance_fields = zip(
        _DEVIANCE_TEST_SCHEMA.items(), deviance_test(reduced_model, full_model)
    )
    deviance_cols = {
        name: F.lit(value).cast(dtype) for (name, dtype), value in deviance_fields
    }
    return reduced_model.coefficients(spark).withColumns(deviance_cols)


def auction_overdispersion(spark: SparkSession, tables: str) -> DataFrame:
    """Test the ``competitive`` label for overdispersion relative to a binomial model."""
    return overdispersion_test(complete(load(spark, tables, "auctions")), LABEL)


def gradient_descent_line(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear regression of closing price on opening price per category using penalised gradient descent."""
    auctions = load(spark, tables, "auctions").dropna(subset="category")
    return gradient_descent(
        auctions.selectExpr("category", "open_price AS x", "close_price AS y"),
        ["category"],
    )


def run_competition_study(
    spark: SparkSession,
    source: str,
    output: str,
    train_share: float = 0.6,
    seed: int = 1,
    single_line: bool = False,
) -> None:
    """Model competitive bidding from auction CSV files or a table, and write scores, coefficients and tests."""
    auctions = read_auctions(spark, source, single_line)
    study = build_competition_study(auctions, train_share, seed)
    invalid_counts = (
        flag_invalid_auctions(auctions)
        .dropna(subset="problem")
        .groupBy("problem")
        .agg(F.count("*").alias("n_rows"))
    )
    write_tables(
        output, scores=study.scores(), left_out=invalid_counts, **study.reports()
    )


def run_comparable_auctions(
    spark: SparkSession,
    source: str,
    output: str,
    width: float = 0.05,
    single_line: bool = False,
) -> None:
    """Match each auction to earlier ones with a similar opening price, and write the match statistics."""
    write_tables(
        output,
        matches=find_comparable_auctions(
            read_auctions(spark, source, single_line), width
        ),
    )


def run_gradient_descent(
    spark: SparkSession,
    source: str,
    output: str,
    intercept: float = 0.0,
    slope: float = 0.0,
    rate: float = 0.0001,
    steps: int = 2500,
    penalty: str = "square",
    by: str | None = None,
) -> None:
    """Fit a linear regression to points from a headerless 'x,y' CSV file or a table, optionally per group."""
    points = (
        read_table(spark, source)
        if is_table(source)
        else read_csv(spark, source, "x double, y double", False)
    )
    write_tables(
        output,
        line=gradient_descent(
            points, [by] if by else [], intercept, slope, rate, steps, penalty
        ),
    )
