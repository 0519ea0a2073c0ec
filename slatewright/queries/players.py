"""Queries on the stored player lists: cleaning, valuation and salary models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.models import salary
from slatewright.operators import cleaning, valuation
from slatewright.plans.slates import publish_series
from slatewright.session import materialize, scratch_dir
from slatewright.sources.tables import read_table

_FIT_COLUMNS = ["slate_id", "row_ord", "salary", "avg_points"]


def clean_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players whose games have not started and whose salary and points are numeric."""
    usable = cleaning.usable_players(read_table(spark, data_dir, "slate_players"))
    return usable.select(
        "slate_id", "row_ord", "position", "name", "team", "salary", "avg_points"
    )


def slate_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each slate's rows after cleaning and whether they suffice to fit a model and build a lineup."""
    return cleaning.summarize_readiness(read_table(spark, data_dir, "slate_players"))


def slot_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's eligible roster slots, with their rank by points within each slot."""
    return cleaning.eligible_slots(clean_players(spark, data_dir))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player name with its normalized join key and the number of rows that excluding it would match."""
    name_counts = cleaning.with_name_counts(
        read_table(spark, data_dir, "slate_players").select(
            "slate_id", "row_ord", "name"
        )
    )
    return name_counts.select(
        "slate_id", "row_ord", "name", "normalized_name", "n_namesakes"
    )


def slate_position_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the usable player count and replacement level per slate and position."""
    return valuation.position_summary(clean_players(spark, data_dir))


def player_vorp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's value over replacement (VORP): points above the mean for their slate and position."""
    players_with_vorp = valuation.with_vorp(clean_players(spark, data_dir))
    return players_with_vorp.select(
        "slate_id", "row_ord", "position", "avg_points", "replacement_level", "vorp"
    )


def salary_value_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's points per 1,000 of salary and salary per point."""
    return valuation.with_value_ratios(
        clean_players(spark, data_dir).drop("name", "team")
    )


def undervalued_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five players per slate and position by points above their salary-based prediction."""
    undervalued = valuation.top_undervalued_players(clean_players(spark, data_dir))
    return undervalued.select(
        "slate_id",
        "position",
        "value_rank",
        "row_ord",
        "name",
        "salary",
        "avg_points",
        "surplus",
    )


def approx_position_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary and points percentiles per position across all slates."""
    return valuation.position_quantiles(clean_players(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players per position across all slates."""
    return valuation.count_distinct_players(
        read_table(spark, data_dir, "slate_players")
    )


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's points from salary with a per-slate linear least-squares regression."""
    predictions = salary.with_linear_fit(clean_players(spark, data_dir))
    return predictions.select(
        *_FIT_COLUMNS, "slope", "intercept", F.col("linear").alias("predicted_points")
    )


def fit_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's points from salary with a per-slate quadratic least-squares regression."""
    predictions = salary.with_predictions(
        clean_players(spark, data_dir), ["polynomial"]
    )
    return predictions.selectExpr(
        *_FIT_COLUMNS,
        "salary * salary AS salary_squared",
        "polynomial AS predicted_points",
    )


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's points from salary with a per-slate regression tree of depth four."""
    predictions = salary.with_predictions(
        clean_players(spark, data_dir), ["decision_tree"]
    )
    return predictions.select(
        *_FIT_COLUMNS, F.col("decision_tree").alias("predicted_points")
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's points from salary with a per-slate random forest of 100 trees."""
    predictions = salary.with_predictions(
        materialize(clean_players(spark, data_dir).select(_FIT_COLUMNS)),
        ["random_forest"],
    )
    return predictions.select(
        *_FIT_COLUMNS, F.col("random_forest").alias("predicted_points")
    )


def compare_salary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-slate training errors for the mean baseline and each of the four models."""
    return salary.compute_training_errors(clean_players(spark, data_dir))


def cross_validate_salary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-slate five-fold cross-validation errors for the linear, quadratic and decision tree models."""
    return salary.cross_validate(clean_players(spark, data_dir))


def pooled_salary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict points at each salary with linear, quadratic and decision tree models pooled across all slates."""
    return salary.fit_market_curves(clean_players(spark, data_dir))


def pooled_salary_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict points at each salary with one random forest of 100 trees pooled across all slates."""
    return salary.fit_market_forest(clean_players(spark, data_dir))


def publish_fit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON series of all four models for each slate and read back their data points."""
    return publish_series(spark, data_dir, scratch_dir(spark, "series"))
