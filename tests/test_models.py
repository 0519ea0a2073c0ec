"""Tests for model fitting on small edge-case inputs."""

import numpy as np
import pytest
from slatewright.models.forest import Forest
from slatewright.models.levels import aggregate_price_levels
from slatewright.models.salary import SLATE_KEY, fit_levels, fit_slates, cross_validate
from tests.support import fits
from tests.support.compare import assert_same_rows, group_rows, collect_rows

SLATES = {
    "one row": [(5000, 3)],
    "one salary": [(4000.1, 1), (4000.1, 2), (4000.1, 6)],
    "two salaries": [(3000, 1), (3000, 2), (9000, -4)],
    "equal points": [(salary, 0.1) for salary in range(3000, 3040)],
    "splits that tie only in decimals": [
        (3000 + 100 * step, round(0.1 * step + 0.7, 1)) for step in range(37)
    ],
    "large salaries close together": [
        (1e9 + step, (step * 7) % 5 + step * step / 10) for step in range(40)
    ],
}
ROWS = [
    {
        "slate_id": slate_id,
        "row_ord": row_ord,
        "salary": float(salary),
        "avg_points": float(points),
    }
    for slate_id, pairs in enumerate(SLATES.values())
    for row_ord, (salary, points) in enumerate(pairs)
]


@pytest.mark.parametrize("task_levels", [1_000, 2])
def test_single_task_and_distributed_fits_match_reference(spark, task_levels):
    levels_df = aggregate_price_levels(spark.createDataFrame(ROWS), SLATE_KEY)
    levels_by_slate = group_rows(
        collect_rows(fit_levels(levels_df, SLATE_KEY, task_levels=task_levels)),
        "slate_id",
    )
    for slate_id, rows in group_rows(ROWS, "slate_id").items():
        for model in fits.MODELS:
            actual = {
                level["salary"]: level[model] for level in levels_by_slate[slate_id]
            }
            assert actual == pytest.approx(fits.predictions(model, rows), abs=1e-6), (
                list(SLATES)[slate_id],
                model,
            )


def test_unknown_model_raises(spark):
    with pytest.raises(ValueError, match="spline"):
        fit_slates(spark.createDataFrame(ROWS), ["linear", "spline"])


def test_held_out_salary_on_split_threshold_uses_left_branch(spark):
    rows = [
        (1, 0, 1000.0, 0.0),
        (1, 1, 2000.0, 1.0),
        (1, 2, 3000.0, 10.0),
        (2, 0, 1000.0, 1.0),
        (2, 5, 2000.0, 2.0),
    ]
    errors_df = cross_validate(
        spark.createDataFrame(rows, ["slate_id", "row_ord", "salary", "avg_points"])
    )
    assert {
        (row.slate_id, row.model_type): row.mae for row in errors_df.collect()
    } == pytest.approx(
        {
            (1, "decision_tree"): (1 + 1 + 9) / 3,
            (1, "linear"): (8 + 4 + 8) / 3,
            (1, "polynomial"): (8 + 4 + 8) / 3,
        }
    )


@pytest.mark.parametrize("block_rows", [1_000, 15])
def test_forest_averages_fully_grown_trees_on_bootstrap_samples(spark, block_rows):
    rng = np.random.default_rng(0)
    pairs = [(float(rng.integers(30)), float(rng.integers(9))) for _ in range(40)]
    rows = [
        {"slate_id": 1, "salary": salary, "avg_points": points}
        for salary, points in pairs
    ]
    trees = [
        fits.tree([rows[index] for index in rng.integers(40, size=40)], depth=40)
        for _ in range(2_000)
    ]
    expected = {
        row["salary"]: np.mean([tree(row["salary"]) for tree in trees]) for row in rows
    }
    fitted_df = Forest(trees=4_000, block_rows=block_rows).fit(
        spark.createDataFrame(rows), SLATE_KEY
    )
    assert {
        row.salary: row.random_forest for row in fitted_df.collect()
    } == pytest.approx(expected, abs=0.3)


def test_forest_is_independent_of_block_size(spark):
    df = spark.range(14_000).selectExpr(
        "if(id < 13000, 1, id % 3 + 2) AS slate_id",
        "double(if(id % 2 = 0, 5000, pmod(hash(id), 3000))) AS salary",
        "double(if(id % 5 > 0, 0, pmod(hash(id, 1), 40))) AS avg_points",
    )
    results = (
        Forest(20, block_rows=size).fit(df, SLATE_KEY).collect()
        for size in (20_000, 5_000, 10)
    )
    single_block, *multi_block = (
        {(row.slate_id, row.salary): row.random_forest for row in rows}
        for rows in results
    )
    assert multi_block == [pytest.approx(single_block, abs=1e-12)] * 2


def test_forest_is_independent_of_other_slates_and_row_order(spark):
    forest = Forest(block_rows=38)
    expected = collect_rows(
        forest.fit(spark.createDataFrame(ROWS), SLATE_KEY).filter("slate_id >= 4")
    )
    actual = collect_rows(
        forest.fit(
            spark.createDataFrame(ROWS[::-1]).filter("slate_id >= 4").repartition(3),
            SLATE_KEY,
        )
    )
    assert_same_rows(actual, expected, 1e-12)
