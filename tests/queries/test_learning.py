"""Full-table tests of the ML models: holdout accuracy and optimality of the defense ratings."""

import numpy as np
import pytest

from tests.support.compare import assert_same_rows, group_rows
from tests.support.fits import rmse

# With fewer training rows than this, a model only has to match the mean baseline.
MIN_ROWS = 5_000


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


@pytest.mark.parametrize(
    "name", ["forest_points_model", "boosted_points_model", "neural_points_model"]
)
def test_model_beats_mean_baseline_on_latest_season(name, result, stated):
    dataset = stated("build_training_table")
    rows = result(name)
    latest_season = max(row["season"] for row in dataset)
    train_points = column(
        [row for row in dataset if row["season"] < latest_season], "points"
    )
    compared_columns = ["player_id", "game_id", "season", "points"]
    test_rows = [
        {key: row[key] for key in compared_columns}
        for row in dataset
        if row["season"] == latest_season
    ]
    assert_same_rows(
        [{key: row[key] for key in compared_columns} for row in rows], test_rows
    )

    points = column(rows, "points")
    predicted = column(rows, "predicted_points")
    assert column(rows, "baseline_points") == pytest.approx(train_points.mean())
    assert (
        train_points.min() <= predicted.min() and predicted.max() <= train_points.max()
    )
    assert rmse(points - predicted) <= (
        0.85 if len(train_points) >= MIN_ROWS else 1
    ) * rmse(points - train_points.mean())


def test_cross_validate_points_models(result, stated):
    dataset = stated("build_training_table")
    rows = result("cross_validate_points_models")
    folds = column(dataset, "player_id") % 5
    salary = column(dataset, "salary")
    points = column(dataset, "points")
    assert sorted(row["fold"] for row in rows) == sorted(set(folds))
    for row in rows:
        test_mask = folds == row["fold"]
        linear_fit = np.polynomial.Polynomial.fit(
            salary[~test_mask], points[~test_mask], 1
        )
        assert (row["n_train"], row["n_test"]) == ((~test_mask).sum(), test_mask.sum())
        assert row["rmse_mean"] == pytest.approx(
            rmse(points[test_mask] - points[~test_mask].mean())
        )
        assert row["rmse_salary"] == pytest.approx(
            rmse(points[test_mask] - linear_fit(salary[test_mask]))
        )
    max_rmse = (0.85 if len(dataset) >= MIN_ROWS else 1) * column(
        rows, "rmse_mean"
    ).mean()
    assert (
        max(column(rows, "rmse_forest").mean(), column(rows, "rmse_boosted").mean())
        <= max_rmse
    )


def test_project_slate_points_correlates_with_avg_points(result, stated, slates):
    rows = result("project_slate_points")
    link_columns = ["slate_id", "row_ord", "player_id", "form_points"]
    linked_rows = [
        {key: row[key] for key in link_columns} for row in stated("link_slate_players")
    ]
    assert_same_rows(
        [{key: row[key] for key in link_columns} for row in rows], linked_rows
    )
    for group in group_rows(rows, "position", "salary", "form_points").values():
        assert len({row["projected_points"] for row in group}) == 1

    correlations = []
    for slate_id, slate in group_rows(
        sorted(rows, key=lambda row: row["row_ord"]), "slate_id"
    ).items():
        projected = column(slate, "projected_points")
        avg_points = column(slates[slate_id], "avg_points")
        if np.ptp(projected) and np.ptp(avg_points):
            correlations.append(np.corrcoef(projected, avg_points)[0, 1])
    assert np.median(correlations) >= 0.6


def test_adjusted_defense_ratings_minimize_ridge_loss(result, stated):
    valid_rows = [
        row
        for row in stated("upsert_weekly_results")
        if None not in (row["points"], row["opponent"])
    ]
    expected = []
    for season, rows in group_rows(valid_rows, "season").items():
        points = column(rows, "points")
        _, player_idx = np.unique(column(rows, "player_id"), return_inverse=True)
        opponents, defense_idx = np.unique(
            np.array([row["opponent"] for row in rows], object), return_inverse=True
        )
        centered = points - points.mean()
        defense_effects = np.zeros(len(opponents))
        for _ in range(2_000):
            player_effects = np.bincount(
                player_idx, centered - defense_effects[defense_idx]
            ) / (np.bincount(player_idx) + 5)
            defense_effects = np.bincount(
                defense_idx, centered - player_effects[player_idx]
            ) / (np.bincount(defense_idx) + 5)
        for index, opponent in enumerate(opponents):
            points_allowed = points[defense_idx == index]
            ratings = {
                "mean_allowed": points_allowed.mean(),
                "adjusted_allowed": points.mean() + defense_effects[index],
            }
            expected.append(
                {
                    "season": season,
                    "opponent": opponent,
                    "n_results": len(points_allowed),
                }
                | ratings
            )
    assert_same_rows(result("adjusted_defense_ratings"), expected, 2e-7)
