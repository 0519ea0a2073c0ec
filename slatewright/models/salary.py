"""Fit the four regression models of average points on salary, for all slates at once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.models.curves import fit_lines, with_curves
from slatewright.models.forest import Forest
from slatewright.models.levels import (
    WindowedGroups,
    DistributedGroups,
    aggregate_price_levels,
)
from slatewright.models.tree import with_tree_predictions
from slatewright.operators.skew import join_lookup, repartition_by_keys
from slatewright.session import materialize, run_concurrently

# Exact models involve no random sampling; MODEL_TYPES lists all models.
EXACT_MODELS = ("linear", "polynomial", "decision_tree")
MODEL_TYPES = (*EXACT_MODELS, "random_forest")

SLATE_KEY = ["slate_id"]
MAX_LEVELS_PER_TASK = 50_000


def fit_levels(
    levels: DataFrame,
    keys: Sequence[str],
    models: Sequence[str] = EXACT_MODELS,
    task_levels: int = MAX_LEVELS_PER_TASK,
) -> DataFrame:
    """Add predictions to the price levels for each of ``models`` that is in ``EXACT_MODELS``.

    A group with more than ``task_levels`` distinct salaries is fitted across the cluster instead of in one task.
    """

    def fit(df: DataFrame, groups: WindowedGroups) -> DataFrame:
        df = with_curves(df, groups) if {"linear", "polynomial"} & set(models) else df
        return with_tree_predictions(df, groups) if "decision_tree" in models else df

    levels = materialize(levels)
    large_groups = levels.groupBy(*keys).count().filter(F.col("count") > task_levels)
    if large_groups.isEmpty():
        return fit(repartition_by_keys(levels, keys), WindowedGroups(tuple(keys)))
    small_group_fits = fit(
        repartition_by_keys(join_lookup(levels, large_groups, keys, "left_anti"), keys),
        WindowedGroups(tuple(keys)),
    )
    return small_group_fits.unionByName(
        fit(
            join_lookup(levels, large_groups, keys, "left_semi"),
            DistributedGroups(tuple(keys)),
        )
    )


def fit_slates(
    players: DataFrame, models: Sequence[str] = MODEL_TYPES, forest: Forest = Forest()
) -> DataFrame:
    """Return one row per slate and salary, with a prediction column named after each of ``models``."""
    if unknown := set(models) - set(MODEL_TYPES):
        raise ValueError(f"Unknown models {sorted(unknown)}; choose from {MODEL_TYPES}")
    fit_jobs = []
    if set(models) & set(EXACT_MODELS):
        fit_jobs.append(
            lambda: fit_levels(
                aggregate_price_levels(players, SLATE_KEY), SLATE_KEY, models
            )
        )
    if "random_forest" in models:
        fit_jobs.append(lambda: forest.fit(players, SLATE_KEY))
    join_keys = [*SLATE_KEY, "salary"]
    fitted = reduce(
        lambda left, right: left.join(right, join_keys),
        run_concurrently(players.sparkSession, *fit_jobs),
    )
    return fitted.select(*join_keys, *models)


def with_predictions(
    players: DataFrame, models: Sequence[str] = MODEL_TYPES, forest: Forest = Forest()
) -> DataFrame:
    """Score every row with the ``models`` fitted to its slate."""
    return join_lookup(
        players, fit_slates(players, models, forest), [*SLATE_KEY, "salary"]
    )


def with_linear_fit(players: DataFrame) -> DataFrame:
    """Add each slate's ``slope`` and ``intercept`` and the ``linear`` prediction, without building price levels."""
    with_coefficients = join_lookup(players, fit_lines(players, SLATE_KEY), SLATE_KEY)
    return with_coefficients.withColumn(
        "linear", F.col("intercept") + F.col("slope") * F.col("salary")
    )


def compute_training_errors(players: DataFrame) -> DataFrame:
    """Compute the training RMSE of the mean baseline and of each model, per slate."""
    players = materialize(players.select(*SLATE_KEY, "salary", "avg_points"))
    return (
        with_predictions(players)
        .groupBy(SLATE_KEY)
        .agg(
            F.count("*").alias("n_usable"),
            F.stddev_pop("avg_points").alias("rmse_mean"),
            _rmse("linear").alias("rmse_linear"),
            _rmse("polynomial").alias("rmse_polynomial"),
            _rmse("decision_tree").alias("rmse_tree"),
            _rmse("random_forest").alias("rmse_forest"),
        )
    )


def cross_validate(players: DataFrame, folds: int = 5) -> DataFrame:
    """Compute k-fold cross-validation errors per slate and exact model.

    A row's fold is ``row_ord`` modulo ``folds``. One aggregation yields the training levels for all folds,
    which are then fitted in parallel. A slate whose rows all fall in one fold has no training data.
    """
    with_folds = players.select(
        *SLATE_KEY,
        F.pmod("row_ord", F.lit(folds)).cast("int").alias("fold"),
        "salary",
        "avg_points",
    )

    def build_training_level(fold: int) -> Column:
        points = F.when(F.col("fold") != fold, F.col("avg_points"))
        total = F.coalesce(F.sum(points), F.lit(0.0))
        return F.struct(
            F.lit(fold).alias("fold"), F.count(points).alias("n"), total.alias("points")
        )

    levels = with_folds.groupBy(*SLATE_KEY, "salary").agg(
        F.array(*map(build_training_level, range(folds))).alias("folds")
    )
    fitted = fit_levels(
        levels.select(*SLATE_KEY, "salary", F.inline("folds")), [*SLATE_KEY, "fold"]
    )
    metrics = [
        F.struct(
            F.lit(model).alias("model_type"),
            F.count("*").alias("n_tested"),
            _rmse(model).alias("rmse"),
            F.avg(F.abs(F.col("avg_points") - F.col(model))).alias("mae"),
        )
        for model in EXACT_MODELS
    ]
    predictions = join_lookup(
        with_folds,
        fitted.filter(F.col("decision_tree").isNotNull()),
        [*SLATE_KEY, "fold", "salary"],
    )
    return (
        predictions.groupBy(SLATE_KEY)
        .agg(F.array(*metrics).alias("errors"))
        .select(*SLATE_KEY, F.inline("errors"))
    )


def fit_market_curves(players: DataFrame) -> DataFrame:
    """Fit the linear, quadratic and tree models to all slates combined and predict at every distinct salary."""
    levels = aggregate_price_levels(players, []).withColumn("market", F.lit(0))
    return fit_levels(levels, ["market"]).select(
        "salary",
        F.col("n").alias("n_players"),
        (F.col("points") / F.col("n")).alias("mean_points"),
        F.col("linear").alias("linear_points"),
        F.col("polynomial").alias("polynomial_points"),
        F.col("decision_tree").alias("tree_points"),
    )


def fit_market_forest(players: DataFrame, forest: Forest = Forest()) -> DataFrame:
    """Fit one forest to all slates combined.

    Return its prediction with the observed mean and standard deviation of points at every distinct salary.
    """
    market_df = players.select(F.lit(0).alias("market"), "salary", "avg_points")
    observed = market_df.groupBy("salary").agg(
        F.count("*").alias("n_players"),
        F.avg("avg_points").alias("mean_points"),
        F.stddev_pop("avg_points").alias("sd_points"),
    )
    fitted = forest.fit_in_blocks(market_df, ["market"]).select(
        "salary", F.col("random_forest").alias("forest_points")
    )
    return observed.join(fitted, "salary")


def _rmse(prediction_column: str) -> Column:
    return F.sqrt(F.avg((F.col("avg_points") - F.col(prediction_column)) ** 2))
