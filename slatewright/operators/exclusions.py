"""Resolve lineup requests and apply their player exclusions."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewright.functions.names import normalize_name, typed_names
from slatewright.models.salary import MODEL_TYPES, fit_slates
from slatewright.operators.cleaning import is_available, with_match_key
from slatewright.operators.skew import (
    join_lookup,
    join_salted,
    repartition_by_keys,
    top_n_per_key,
)
from slatewright.session import materialize

NAME_KEY = ["slate_id", "normalized_name"]


def resolve(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, apply defaults, and derive ``typed_names`` and the effective ``objective``.

    An unknown method, or regression with an unknown model, silently falls back to 'standard' and sets ``fell_back``.
    """
    method = F.coalesce("optimization_method", F.lit("standard"))
    model = F.coalesce("model_type", F.lit("linear"))
    objective = (
        F.when(method == "vorp", "vorp")
        .when((method == "regression") & model.isin(*MODEL_TYPES), model)
        .otherwise("standard")
    )
    deduped_df = requests.select(
        "request_id", "slate_id", "exclude_players", "optimization_method", "model_type"
    ).distinct()
    return deduped_df.select(
        "request_id",
        "slate_id",
        method.alias("method"),
        model.alias("model_type"),
        objective.alias("objective"),
        ((objective == "standard") & (method != "standard")).alias("fell_back"),
        typed_names(F.col("exclude_players")).alias("typed_names"),
    )


def explode_exclusions(resolved_df: DataFrame) -> DataFrame:
    """Return one row per user-entered name, including duplicates, with its list index and normalized name."""
    exploded_df = resolved_df.select(
        "request_id",
        "slate_id",
        F.posexplode("typed_names").alias("ordinal", "typed_name"),
    )
    return exploded_df.select(
        "request_id",
        "ordinal",
        "slate_id",
        "typed_name",
        normalize_name(F.col("typed_name")).alias("normalized_name"),
    )


def excluded_names(resolved_df: DataFrame) -> DataFrame:
    """Return the distinct normalized names that each request excludes."""
    return explode_exclusions(resolved_df).select("request_id", *NAME_KEY).distinct()


def filter_to_requested_slates(players: DataFrame, resolved_df: DataFrame) -> DataFrame:
    return join_lookup(
        players, resolved_df.select("slate_id").distinct(), ["slate_id"], "left_semi"
    )


def build_request_pools(
    resolved_df: DataFrame, usable_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per request and non-excluded usable player in its slate, with the request columns in ``carry``.

    An exclusion removes every player with that normalized name.
    """
    players = with_match_key(filter_to_requested_slates(usable_df, resolved_df))
    # Attach exclusions to each request as an array to avoid a separate shuffle of the much larger pools.
    exclusions = (
        explode_exclusions(resolved_df)
        .groupBy("request_id")
        .agg(F.collect_set("normalized_name").alias("excluded"))
    )
    requests = resolved_df.select("request_id", "slate_id", *carry).join(
        exclusions, "request_id", "left"
    )
    pools = join_salted(players, requests, ["slate_id"], ["row_ord"], piece_rows=1_000)
    return pools.filter(
        ~F.array_contains("excluded", F.col("normalized_name")).eqNullSafe(True)
    ).drop("excluded")


def compute_replacement_levels(
    resolved_df: DataFrame, usable_df: DataFrame
) -> DataFrame:
    """Compute the player count, mean points and rank by count for each request and position, after exclusions."""
    players = with_match_key(
        filter_to_requested_slates(
            usable_df.filter(F.col("position").isNotNull()), resolved_df
        )
    )
    rank_window = Window.partitionBy("request_id").orderBy(
        F.desc("n_players"), "position"
    )
    stats = aggregate_position_stats(
        resolved_df, excluded_names(resolved_df), players
    ).filter(F.col("n_players") > 0)
    return stats.drop("n_removed", "removed_names").withColumn(
        "count_rank", F.row_number().over(rank_window)
    )


def aggregate_position_stats(
    resolved_df: DataFrame, exclusions: DataFrame, players: DataFrame
) -> DataFrame:
    """Compute ``n_players``, ``replacement_level``, ``n_removed`` and ``removed_names`` per request and position.

    Totals for the names in ``exclusions`` (see ``excluded_names``) are subtracted from the slate totals, so pools are
    never materialized. Points are summed as exact integers within magnitude buckets, so subtracting an excluded
    outlier causes no precision loss for the remaining players.
    """
    unit = F.pow(
        2.0,
        8 * F.floor(F.log2(F.greatest(F.abs("avg_points"), F.lit(2.0**-900))) / 8) - 53,
    )
    scaled_points = (
        F.rint(F.col("avg_points") / F.col("unit")).cast("bigint").cast("decimal(20,0)")
    )
    players = players.withColumn("unit", unit)
    agg_exprs = [F.count("*").alias("n"), F.sum(scaled_points).alias("units")]
    slate_totals = players.groupBy("slate_id", "position", "unit").agg(*agg_exprs)
    name_totals = players.groupBy(*NAME_KEY, "position", "unit").agg(*agg_exprs)
    request_totals = join_lookup(
        resolved_df.select("request_id", "slate_id"), slate_totals, ["slate_id"]
    )
    deductions = join_lookup(exclusions, name_totals, NAME_KEY).withColumns(
        {"n": -F.col("n"), "units": -F.col("units")}
    )
    return (
        request_totals.unionByName(deductions, allowMissingColumns=True)
        .repartition("request_id")
        .groupBy("request_id", "position", "unit")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("n_removed"),
            (F.sum("units") * F.col("unit")).alias("points"),
            F.collect_list("normalized_name").alias("names"),
        )
        .groupBy("request_id", "position")
        .agg(
            F.sum("n").alias("n_players"),
            F.try_divide(F.sum("points"), F.sum("n")).alias("replacement_level"),
            F.sum("n_removed").alias("n_removed"),
            F.flatten(F.collect_list("names")).alias("removed_names"),
        )
    )


def scored_pools(resolved_df: DataFrame, usable_df: DataFrame) -> DataFrame:
    """Return ``build_request_pools`` output with each request's ``objective`` and each player's ``objective_points``.

    Models are fitted before exclusions. Value over replacement is computed after exclusions and is null for players
    with no position.
    """
    objective = F.col("objective")
    usable_df = materialize(filter_to_requested_slates(usable_df, resolved_df))
    predictions = fit_slates(
        filter_to_requested_slates(
            usable_df, resolved_df.filter(objective.isin(*MODEL_TYPES))
        )
    )
    levels = compute_replacement_levels(
        resolved_df.filter(objective == "vorp"), usable_df
    ).groupBy("request_id")
    levels = levels.agg(
        F.map_from_entries(
            F.collect_list(F.struct("position", "replacement_level"))
        ).alias("levels")
    )
    scored_df = join_lookup(usable_df, predictions, ["slate_id", "salary"], "left")
    pools = build_request_pools(
        resolved_df.join(levels, "request_id", "left"),
        scored_df,
        carry=["objective", "levels"],
    )
    points = F.when(
        objective == "vorp", F.col("avg_points") - F.col("levels")[F.col("position")]
    )
    for model in MODEL_TYPES:
        points = points.when(objective == model, F.col(model))
    return pools.withColumn(
        "objective_points", points.otherwise(F.col("avg_points"))
    ).drop("levels", *MODEL_TYPES)


def listed_names(resolved_df: DataFrame, players: DataFrame) -> DataFrame:
    """Return the distinct normalized names of available players in slates with at least one exclusion."""
    requests_with_exclusions = resolved_df.filter(F.array_size("typed_names") > 0)
    available_df = filter_to_requested_slates(
        players.filter(is_available()).select("slate_id", "name"),
        requests_with_exclusions,
    )
    return with_match_key(available_df).select(NAME_KEY).distinct()


def unmatched(resolved_df: DataFrame, players: DataFrame) -> DataFrame:
    """Return exclusions that match no available player, skipping slates with no available players."""
    return find_unmatched_exclusions(
        resolved_df, players.filter(is_available()), listed_names(resolved_df, players)
    )


def find_unmatched_exclusions(
    resolved_df: DataFrame, available_df: DataFrame, player_names: DataFrame
) -> DataFrame:
    """Compute ``unmatched`` from precomputed available rows and their distinct normalized ``player_names``."""
    exclusions = explode_exclusions(
        join_lookup(
            resolved_df,
            available_df.select("slate_id").distinct(),
            ["slate_id"],
            "left_semi",
        )
    )
    return join_lookup(exclusions, player_names, NAME_KEY, "left_anti")


def top_excluded_names(
    resolved_df: DataFrame, players: DataFrame, n: int = 5
) -> DataFrame:
    """Return each slate's ``n`` most excluded available player names and the share of requests excluding each."""
    exclusions = excluded_names(resolved_df).filter(F.col("normalized_name") != "")
    matched_counts = join_lookup(
        exclusions.groupBy(NAME_KEY).agg(F.count("*").alias("n_requests")),
        listed_names(resolved_df, players),
        NAME_KEY,
        "left_semi",
    )
    top_names = top_n_per_key(
        matched_counts,
        ["slate_id"],
        [F.desc("n_requests"), "normalized_name"],
        n,
        "name_rank",
    )
    return top_names.join(resolved_df.groupBy("slate_id").count(), "slate_id").select(
        "slate_id",
        "name_rank",
        "normalized_name",
        "n_requests",
        (F.col("n_requests") / F.col("count")).alias("request_share"),
    )


def suggest_names(resolved_df: DataFrame, players: DataFrame) -> DataFrame:
    """Return every unmatched exclusion with the closest available player name within edit distance 2, if any.

    Blocking avoids an all-pairs comparison. Two edits affect at most two of a player name's four segments,
    so the other two appear unchanged in the user-entered name. Joining on the unchanged segments yields no
    false negatives, and Levenshtein distance is computed only for the resulting candidate pairs.
    """
    unmatched_df = materialize(unmatched(resolved_df, players))
    query_names = (
        unmatched_df.select(NAME_KEY).filter(F.col("normalized_name") != "").distinct()
    )
    player_names = listed_names(
        filter_to_requested_slates(resolved_df, query_names), players
    ).filter(F.col("normalized_name") != "")
    # Each query name expands to 78 blocking keys, which Spark's size estimate ignores. Without the merge hint,
    # Spark collects them all on the driver for a broadcast join.
    candidate_pairs = join_lookup(
        _build_blocking_keys(player_names, edits=0).withColumnRenamed(
            "normalized_name", "suggestion"
        ),
        _build_blocking_keys(repartition_by_keys(query_names, NAME_KEY), edits=2)
        .distinct()
        .hint("merge"),
        ["slate_id", "quarters"],
    )
    best_matches = (
        candidate_pairs.withColumn(
            "distance", F.levenshtein("normalized_name", "suggestion", 2)
        )
        .filter(F.col("distance") > 0)
        .groupBy(NAME_KEY)
        .agg(F.min(F.struct("distance", "suggestion")).alias("nearest"))
    )
    return join_lookup(unmatched_df, best_matches, NAME_KEY, "left").select(
        "request_id",
        "ordinal",
        "normalized_name",
        "nearest.suggestion",
        "nearest.distance",
    )


def _build_blocking_keys(names: DataFrame, edits: int) -> DataFrame:
    """Generate blocking keys by hashing each name with two of its four segments omitted.

    Emits one key per pair of omitted segments and per change in their lengths possible within ``edits`` edits.
    """
    length_deltas = [
        pair
        for pair in itertools.product(range(-edits, edits + 1), repeat=2)
        if sum(map(abs, pair)) <= edits
    ]
    cases = [
        (*segments, *deltas)
        for segments in itertools.combinations(range(4), 2)
        for deltas in length_deltas
    ]
    name = F.col("normalized_name")
    first_omitted = F.col("col1")
    second_omitted = F.col("col2")
    first_delta = F.col("col3")
    total_delta = first_delta + F.col("col4")
    original_length = F.length(name) - total_delta

    def extract_segments(start: Column, end: Column, offset: Column) -> Column:
        start_pos, end_pos = (
            (original_length * segment / 4).cast("int") for segment in (start, end)
        )
        return F.substring(name, start_pos + offset + 1, end_pos - start_pos)

    blocking_key = F.xxhash64(
        original_length,
        first_omitted,
        second_omitted,
        extract_segments(F.lit(0), first_omitted, F.lit(0)),
        extract_segments(first_omitted + 1, second_omitted, first_delta),
        extract_segments(second_omitted + 1, F.lit(4), total_delta),
    )
    exploded_cases = F.inline(F.expr(f"array({', '.join(map(str, cases))})"))
    return names.select(*NAME_KEY, exploded_cases).select(
        *NAME_KEY, blocking_key.alias("quarters")
    )
