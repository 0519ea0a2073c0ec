"""Full-table tests of the salary models and approximate aggregates against per-slate reference implementations."""

from collections import Counter

import numpy as np
import pytest

from tests.support import fits
from tests.support.compare import assert_same_rows, group_rows

MODEL_QUERIES = {
    "linear": "fit_linear",
    "polynomial": "fit_polynomial",
    "decision_tree": "fit_decision_tree",
}


def predictions_by_row(rows: list[dict]) -> dict[tuple, float]:
    return {(row["slate_id"], row["row_ord"]): row["predicted_points"] for row in rows}


@pytest.mark.parametrize(("model", "name"), MODEL_QUERIES.items())
def test_exact_models_match_reference_implementation(model, name, result, slates):
    expected = {}
    for slate_id, rows in slates.items():
        predicted = fits.predictions(model, rows)
        expected |= {
            (slate_id, row["row_ord"]): predicted[row["salary"]] for row in rows
        }
    assert predictions_by_row(result(name)) == pytest.approx(expected, abs=1e-9)


def test_fit_random_forest_smooths_per_salary_means(result, slates):
    rows = result("fit_random_forest")
    assert len(rows) == sum(map(len, slates.values()))
    squared_errors = Counter()
    for slate in group_rows(rows, "slate_id").values():
        points = [row["avg_points"] for row in slate]
        min_points, max_points = min(points), max(points)
        squared_errors["slate"] += len(points) * np.var(points)
        for salary_group in group_rows(slate, "salary").values():
            (prediction,) = {row["predicted_points"] for row in salary_group}
            group_points = np.array([row["avg_points"] for row in salary_group])
            assert min_points <= prediction <= max_points
            assert (
                len(group_points) < 30
                or abs(prediction - group_points.mean())
                <= 0.2 * group_points.std() + 1e-6
            )
            squared_errors["level"] += len(group_points) * group_points.var()
            squared_errors["forest"] += np.square(group_points - prediction).sum()
    assert squared_errors["level"] < squared_errors["forest"] < squared_errors["slate"]


def test_compare_salary_models(result, slates):
    forest_predictions = predictions_by_row(result("fit_random_forest"))
    expected = []
    for slate_id, rows in slates.items():
        errors = {"mean": float(np.std([row["avg_points"] for row in rows]))}
        for suffix, model in {
            "linear": "linear",
            "polynomial": "polynomial",
            "tree": "decision_tree",
        }.items():
            predicted = fits.predictions(model, rows)
            errors[suffix] = fits.rmse(
                row["avg_points"] - predicted[row["salary"]] for row in rows
            )
        errors["forest"] = fits.rmse(
            row["avg_points"] - forest_predictions[slate_id, row["row_ord"]]
            for row in rows
        )
        expected.append(
            {"slate_id": slate_id, "n_usable": len(rows)}
            | {f"rmse_{k}": v for k, v in errors.items()}
        )
    assert_same_rows(result("compare_salary_models"), expected)


def test_cross_validate_salary_models(result, slates):
    expected = []
    for slate_id, rows in slates.items():
        folds = {row["row_ord"] % 5 for row in rows}
        for model in fits.MODELS if len(folds) > 1 else []:
            errors = []
            for fold in folds:
                test_rows = [row for row in rows if row["row_ord"] % 5 == fold]
                predicted = fits.predictions(
                    model,
                    [row for row in rows if row["row_ord"] % 5 != fold],
                    test_rows,
                )
                errors += [
                    row["avg_points"] - predicted[row["salary"]] for row in test_rows
                ]
            metrics = {
                "n_tested": len(rows),
                "rmse": fits.rmse(errors),
                "mae": float(np.abs(errors).mean()),
            }
            expected.append({"slate_id": slate_id, "model_type": model} | metrics)
    assert_same_rows(result("cross_validate_salary_models"), expected, 1e-7)


def test_pooled_salary_models(result, slates):
    rows = [row for slate in slates.values() for row in slate]
    linear, quadratic, tree = (fits.predictions(model, rows) for model in fits.MODELS)
    expected = [
        {
            "salary": salary,
            "n_players": len(salary_group),
            "mean_points": float(np.mean([row["avg_points"] for row in salary_group])),
            "linear_points": linear[salary],
            "polynomial_points": quadratic[salary],
            "tree_points": tree[salary],
        }
        for salary, salary_group in sorted(group_rows(rows, "salary").items())
    ]
    actual = sorted(result("pooled_salary_models"), key=lambda row: row["salary"])
    assert actual == [pytest.approx(row, abs=1e-8) for row in expected]


def test_pooled_salary_forest(result, slates):
    by_salary = group_rows(
        [row for slate in slates.values() for row in slate], "salary"
    )
    rows = result("pooled_salary_forest")
    assert sorted(row["salary"] for row in rows) == sorted(by_salary)
    for row in rows:
        points = np.array([player["avg_points"] for player in by_salary[row["salary"]]])
        assert row["n_players"] == len(points)
        assert [row["mean_points"], row["sd_points"]] == pytest.approx(
            [points.mean(), points.std()]
        )
        assert (
            len(points) < 30
            or abs(row["forest_points"] - points.mean()) <= 0.2 * points.std() + 1e-6
        )
    assert any(
        abs(row["forest_points"] - row["mean_points"]) > 0.1
        for row in rows
        if row["n_players"] == 1
    )


def test_publish_fit_series_round_trips_all_predictions(result, slates):
    expected = []
    for model, query_name in (
        MODEL_QUERIES | {"random_forest": "fit_random_forest"}
    ).items():
        predicted = predictions_by_row(result(query_name))
        series_fields = {"model_type": model, "label": model.replace("_", " ").upper()}
        expected += [
            series_fields
            | {
                column: row[column]
                for column in ("slate_id", "name", "salary", "avg_points")
            }
            | {
                "series_index": index,
                "predicted_points": predicted[slate_id, row["row_ord"]],
            }
            for slate_id, rows in slates.items()
            for index, row in enumerate(rows)
        ]
    assert_same_rows(result("publish_fit_series"), expected)


def test_approx_position_quantiles_have_bounded_rank_error(result, slates):
    by_position = group_rows(
        [
            row
            for slate in slates.values()
            for row in slate
            if row["position"] is not None
        ],
        "position",
    )
    rows = result("approx_position_quantiles")
    assert len(rows) == 6 * len(by_position)
    for row in rows:
        assert row["n_players"] == len(by_position[row["position"]])
        for column in ("salary", "avg_points"):
            values = np.array(
                [player[column] for player in by_position[row["position"]]]
            )
            assert row[column] in values
            assert 100 * (values < row[column]).mean() <= row["percentile"] + 0.5
            assert 100 * (values <= row[column]).mean() >= row["percentile"] - 0.5


def assert_close_counts(
    rows: list[dict], key_col: str, count_col: str, estimate_col: str, groups: dict
) -> None:
    assert {row[key_col]: row[count_col] for row in rows} == {
        key: len(members) for key, members in groups.items()
    }
    for row in rows:
        n_distinct = len({member["identity"] for member in groups[row[key_col]]})
        assert 1 <= row[estimate_col] <= row[count_col]
        assert abs(row[estimate_col] - n_distinct) <= max(2, 0.05 * n_distinct)


def test_approx_distinct_players(result, stated):
    normalized_names = {
        row["name"]: row["normalized_name"] for row in stated("match_keys")
    }
    players = [
        row | {"identity": (normalized_names[row["name"]], row["team"])}
        for row in stated("listed_players")
        if row["available"]
        and row["position"] is not None
        and normalized_names.get(row["name"])
    ]
    by_position = group_rows(players, "position")
    assert_close_counts(
        result("approx_distinct_players"),
        "position",
        "n_rows",
        "n_players",
        by_position,
    )


def test_approx_distinct_lineups(result, stated):
    lineups = [
        row | {"identity": frozenset(row["member_rows"] or []) - {None}}
        for row in stated("saved_lineups")
    ]
    by_slate = group_rows([row for row in lineups if row["identity"]], "slate_id")
    assert_close_counts(
        result("approx_distinct_lineups"), "slate_id", "n_saved", "n_distinct", by_slate
    )
