"""Generate lineups for many requests without joining each request to every row of its slate.

Each slate is shortlisted once per objective, with enough depth to cover any of its requests' exclusions.
Requests with the same slate, objective and excluded players are deduplicated into one *scenario* and searched once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.lineups.goal import Goal, sum_member_field
from slatewright.lineups.selection import (
    LINEUPS_PER_POOL,
    prepare_candidates,
    search_pools,
)
from slatewright.lineups.shortlist import (
    Pools,
    keep_top_labels_per_salary,
    get_slot_depths,
    drop_dominated,
)
from slatewright.models.salary import EXACT_MODELS, MODEL_TYPES, fit_slates
from slatewright.operators.cleaning import available_players, with_match_key
from slatewright.operators.exclusions import (
    NAME_KEY,
    excluded_names,
    filter_to_requested_slates,
    aggregate_position_stats,
    find_unmatched_exclusions,
)
from slatewright.operators.skew import join_lookup, join_salted
from slatewright.rules import CLASSIC, RosterRules, lookup_by_slot
from slatewright.session import materialize, run_concurrently

_RECORD_COLUMNS = [
    "slate_id",
    "row_ord",
    "position",
    "name",
    "source_id",
    "game_info",
    "team",
    "salary",
    "avg_points",
]
_SCENARIO_KEY = ["slate_id", "objective", "excluded"]
_SHORTLIST_KEY = ["slate_id", "basis"]
_SCENARIOS_PER_BUCKET = 8


@dataclass(frozen=True)
class RequestPools:
    """A set of requests matched against their slates.

    ``available`` holds the cleaned rows of the requested slates; a row's ``label`` is its match key if any
    request excludes it, otherwise null. ``requests`` holds the resolved requests with their ``excluded``
    labels, ``n_pool``, ``n_removed``, the pool's ``replacement_levels`` indexed by slot code, and any
    ``problem`` with the slate's player list: 'no_data' or 'missing_columns'.
    """

    requests: DataFrame
    available: DataFrame
    rules: RosterRules = CLASSIC

    @classmethod
    def build(
        cls, resolved: DataFrame, slate_players: DataFrame, rules: RosterRules = CLASSIC
    ) -> RequestPools:
        """Match requests from ``exclusions.resolve`` against raw player lists, which are read and cleaned once.

        Rows from a download missing a required column have ``is_complete`` set to false and cannot be selected.
        """
        exclusions = excluded_names(resolved)
        labels = exclusions.select(
            *NAME_KEY, F.col("normalized_name").alias("label")
        ).distinct()
        is_incomplete = (
            F.col("is_complete").eqNullSafe(False)
            if "is_complete" in slate_players.columns
            else F.lit(False)
        )
        players = available_players(filter_to_requested_slates(slate_players, resolved))
        players = players.select(*_RECORD_COLUMNS, is_incomplete.alias("lacking"))
        available = materialize(
            join_lookup(with_match_key(players), labels, NAME_KEY, "left").drop(
                "normalized_name"
            )
        )
        return cls(
            materialize(_with_pool_stats(resolved, exclusions, available, rules)),
            available,
            rules,
        )

    @property
    def players(self) -> DataFrame:
        """The available players with complete data for scoring."""
        return _filter_usable(self.available)

    def unmatched(self) -> DataFrame:
        """Return the user-entered exclusions that match no available player."""
        matched = self.available.select(
            "slate_id", F.col("label").alias("normalized_name")
        ).distinct()
        return find_unmatched_exclusions(self.requests, self.available, matched)

    def by_average_points(self) -> RequestPools:
        """Return a copy with every request's objective overridden to score by average points."""
        return replace(
            self, requests=self.requests.withColumn("objective", F.lit("standard"))
        )

    def lineups(self, count: int = LINEUPS_PER_POOL, gap: float = 0.0) -> DataFrame:
        """Return the best lineups for each request, with ``total_avg_points`` alongside the objective total.

        Models are fitted on the whole slate before exclusions; value over replacement is computed after them.
        ``gap`` is the relative optimality gap: a total may fall short of the optimum by up to that fraction.
        """
        depths = get_slot_depths(self.rules, count)
        scenarios = self.requests.groupBy(_SCENARIO_KEY).agg(
            F.min("replacement_levels").alias("replacement_levels")
        )
        scenarios = scenarios.select("*", _shortlist_basis())

        def is_eligible(candidate: Column) -> Column:
            is_excluded = F.array_contains("excluded", candidate["label"]).eqNullSafe(
                True
            )
            max_rank = F.lit(depths)[candidate["slot"]] + F.array_size("excluded")
            return (candidate["label_rank"] <= max_rank) & ~is_excluded

        def rescore_candidate(candidate: Column) -> Column:
            replacement_level = F.col("replacement_levels")[candidate["slot"]]
            score = candidate["score"] - F.when(
                F.col("objective") == "vorp", replacement_level
            ).otherwise(0.0)
            return candidate.withField("score", score).dropFields("label", "label_rank")

        def build_scenario_pools(shortlists: DataFrame) -> DataFrame:
            pools = join_salted(
                scenarios,
                shortlists,
                _SHORTLIST_KEY,
                _SCENARIO_KEY,
                _SCENARIOS_PER_BUCKET,
            )
            candidates = F.transform(
                F.filter("candidates", is_eligible), rescore_candidate
            )
            return pools.select(*_SCENARIO_KEY, candidates.alias("candidates"))

        goal = Goal(self.rules.shapes(), self.rules.salary_cap, count, gap)
        scenario_lineups = search_pools(
            self._shortlists(depths).transform(build_scenario_pools), goal
        )
        return join_lookup(
            self.requests.select("request_id", *_SCENARIO_KEY),
            scenario_lineups.withColumn(
                "total_avg_points", sum_member_field("avg_points")
            ),
            _SCENARIO_KEY,
        )

    def outcomes(self, count: int = LINEUPS_PER_POOL) -> DataFrame:
        """Return each request with its ``n_lineups``, capped at ``count``, and a ``status`` from ``request_status``.

        Counting only needs feasible lineups, so all scores are zeroed, which shortlists only the cheapest players.
        """
        zero_score_players = self.available.withColumn(
            "avg_points", F.col("avg_points") * 0
        )
        zero_score_pools = replace(
            self.by_average_points(), available=zero_score_players
        )
        counts = (
            zero_score_pools.lineups(count)
            .groupBy("request_id")
            .agg(F.count("*").cast("int").alias("n_lineups"))
        )
        requests_with_counts = self.requests.join(counts, "request_id", "left").fillna(
            {"n_lineups": 0}
        )
        return requests_with_counts.withColumn(
            "status", request_status(F.col("n_lineups"))
        )

    def exclusion_costs(self) -> DataFrame:
        """Compare the best average-points total with and without exclusions, for requests that remove a player."""
        affected_requests = self.by_average_points().requests.filter(
            F.col("n_removed") > 0
        )
        variants = affected_requests.withColumn(
            "excluded", F.explode(F.array("excluded", F.array().cast("array<string>")))
        )
        is_full_pool = F.array_size("excluded") == 0
        totals = (
            replace(self, requests=variants)
            .lineups(count=1)
            .groupBy("request_id")
            .agg(
                F.max(F.when(is_full_pool, F.col("total_points"))).alias("full_points"),
                F.max(F.when(~is_full_pool, F.col("total_points"))).alias(
                    "pool_points"
                ),
            )
        )
        costs = affected_requests.select("request_id", "slate_id", "n_removed").join(
            totals, "request_id", "left"
        )
        return costs.withColumn(
            "points_lost",
            F.abs(F.round(F.col("full_points") - F.col("pool_points"), 6)),
        )

    def _shortlists(self, depths: list[int]) -> Pools:
        """Build a shortlist for each requested combination of slate and ``basis``, grouped into pools."""
        max_exclusions, objectives = self.requests.agg(
            F.max(F.array_size("excluded")), F.collect_set("objective")
        ).first()

        def prune_candidates() -> DataFrame:
            # Models give equal salaries equal scores, so pruning by average points is valid for every objective.
            candidates = prepare_candidates(
                self.players, keep=["slate_id", "label", "avg_points"], rules=self.rules
            )
            return keep_top_labels_per_salary(
                candidates, ["slate_id"], depths, spare=max_exclusions or 0
            )

        def fit_models(models: list[str]) -> DataFrame:
            model_requests = self.requests.filter(F.col("objective").isin(models))
            return materialize(
                fit_slates(
                    filter_to_requested_slates(self.players, model_requests), models
                )
            )

        model_groups = [
            [model for model in group if model in objectives]
            for group in (EXACT_MODELS, ["random_forest"])
        ]
        if fit_jobs := [
            partial(fit_models, models) for models in model_groups if models
        ]:
            top_per_salary, *prediction_dfs = run_concurrently(
                self.players.sparkSession,
                lambda: materialize(prune_candidates()),
                *fit_jobs,
            )
        else:
            top_per_salary = prune_candidates()
            prediction_dfs = []
        for prediction_df in prediction_dfs:
            top_per_salary = join_lookup(
                top_per_salary, prediction_df, ["slate_id", "salary"], "left"
            )

        bases = self.requests.groupBy("slate_id", _shortlist_basis()).agg(
            F.max(F.array_size("excluded")).alias("spare")
        )
        is_within_depth = F.col("label_rank") <= lookup_by_slot(depths) + F.col("spare")
        eligible = join_lookup(
            top_per_salary, bases, ["slate_id"], also=is_within_depth
        )
        predictions = [
            F.when(F.col("basis") == model, F.col(model))
            for model in MODEL_TYPES
            if model in objectives
        ]
        scored = eligible.withColumn("score", F.coalesce(*predictions, "score")).drop(
            "spare", *MODEL_TYPES
        )
        never_excluded_id = F.when(F.col("label").isNull(), F.col("member_id"))
        return Pools.of(
            drop_dominated(scored, _SHORTLIST_KEY, depths, never_excluded_id),
            _SHORTLIST_KEY,
        )


def request_status(n_lineups: Column) -> Column:
    """Return the slate's data ``problem`` if any, otherwise 'ok' if a lineup exists or 'infeasible' if none does."""
    return F.coalesce("problem", F.when(n_lineups > 0, "ok").otherwise("infeasible"))


def _filter_usable(available: DataFrame) -> DataFrame:
    return available.filter(
        "salary IS NOT NULL AND avg_points IS NOT NULL AND NOT lacking"
    ).drop("lacking")


def _with_pool_stats(
    resolved: DataFrame, exclusions: DataFrame, available: DataFrame, rules: RosterRules
) -> DataFrame:
    """Add statistics for each request's player pool after applying its ``exclusions``."""
    position_stats = aggregate_position_stats(
        resolved,
        exclusions,
        _filter_usable(available).withColumnRenamed("label", "normalized_name"),
    )
    levels = [
        F.max(F.when(F.col("position") == position, F.col("replacement_level")))
        for position in rules.positions
    ]
    request_stats = position_stats.groupBy("request_id").agg(
        F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("removed_names")))
        ).alias("excluded"),
        F.sum("n_players").alias("n_pool"),
        F.sum("n_removed").alias("n_removed"),
        F.array(*levels).alias("replacement_levels"),
    )
    slate_flags = available.groupBy("slate_id").agg(F.max("lacking").alias("lacking"))
    problem = F.when(F.col("lacking").isNull(), "no_data").when(
        F.col("lacking"), "missing_columns"
    )
    return (
        join_lookup(
            resolved.join(request_stats, "request_id", "left"),
            slate_flags,
            ["slate_id"],
            "left",
        )
        .withColumns(
            {"excluded": F.coalesce("excluded", F.array()), "problem": problem}
        )
        .fillna({"n_pool": 0, "n_removed": 0})
        .drop("lacking")
    )


def _shortlist_basis() -> Column:
    """Return the objective used to rank a shortlist.

    Subtracting a position's mean preserves the order within that position, so 'vorp' maps to 'standard'.
    """
    return (
        F.when(F.col("objective") == "vorp", "standard")
        .otherwise(F.col("objective"))
        .alias("basis")
    )
