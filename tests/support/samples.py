"""Small sample inputs and test data builders. All names, pages and files are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatewright.sources.tables import SCHEMAS
from tests.support.files import parse_file

SLATE_CSV = """Position,Name,ID,Salary,Game Info,TeamAbbrev,AvgPointsPerGame
QB,Abe Archer,901,"8,000",AAA@BBB,AAA,24.5
QB,José Núñez,902,6200,CCC@DDD,CCC,20.1
QB,Live Larson,903,5000,In Progress,EEE,40.0
RB,Cal O'Dell Jr.,904,8500,AAA@BBB,AAA,22.3
RB,Dev Eaton,905,6800,CCC@DDD,CCC,17.4
RB,Eli Frost,906,5200,,DDD,13.9
RB,Finn Gray,907,4300,AAA@BBB,BBB,9.2
WR,Gus-Ra St. Hale,908,8200,CCC@DDD,DDD,21.7
WR,Hal Irwin,909,6900,AAA@BBB,BBB,16.8
WR,Ian Jost,910,5400,CCC@DDD,CCC,14.6
WR,Jon Kerr,911,4100,in progress,AAA,10.3
WR,Kai Lund,912,3200,AAA@BBB,AAA,6.1
TE,Lou Marsh,913,6000,CCC@DDD,DDD,13.2
TE,Max Noble,914,3400,AAA@BBB,BBB,8.4
DST,77ers ,915,3300,CCC@DDD,CCC,8.0
DST,Otters ,916,2500,AAA@BBB,BBB,5.5
K,Ned Oakes,917,3000,CCC@DDD,DDD,30.0
WR,Bad Salary,918,TBD,AAA@BBB,AAA,25.0
RB,No Points,919,4000,CCC@DDD,CCC,
"""


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after Thursday 9 September 2021, 06:00 UTC."""
    return datetime(2021, 9, 9, 6, tzinfo=timezone.utc) + timedelta(hours=hours)


def download(
    file_id: int,
    slate_id: int,
    body: str | None = SLATE_CSV,
    hour: float = 0,
    **overrides,
) -> dict:
    timestamps = {"fetched_at": timestamp_at(hour), "landed_at": timestamp_at(hour)}
    return (
        {"file_id": file_id, "slate_id": slate_id, "http_status": 200, "body": body}
        | timestamps
        | overrides
    )


def make_page(page_id: int, slate_id: int, hour: float = 0, **overrides) -> dict:
    html = f'<script>load({{"draftGroupId":{slate_id}}})</script>'
    response = {
        "contest_url": "https://contests.example/1",
        "http_status": 200,
        "html": html,
    }
    return (
        {"page_id": page_id, "submitted_at": timestamp_at(hour)} | response | overrides
    )


def request(
    request_id: int, slate_id: int = 1, exclude=None, method=None, model=None
) -> dict:
    settings = {
        "exclude_players": exclude,
        "optimization_method": method,
        "model_type": model,
    }
    return {
        "request_id": request_id,
        "slate_id": slate_id,
        "requested_at": timestamp_at(0),
    } | settings


def make_weekly_result(
    player_id: int, game_id: int, points: float | None, load: int = 0, **overrides
) -> dict:
    game = {"player_id": player_id, "game_id": game_id, "season": 2019, "week": game_id}
    return game | {"points": points, "loaded_at": timestamp_at(load)} | overrides


def make_slate(slate_id: int = 1) -> list[dict]:
    """Parse ``SLATE_CSV`` into ``slate_players`` rows."""
    return parse_file(download(0, slate_id))["records"]


def make_single_lineup_slate(slate_id: int, salaries: list[str]) -> list[dict]:
    """Build nine rows that form a single lineup, with the QB and DST first. Each player scores 10.3."""
    positions = ["QB", "DST", "RB", "RB", "WR", "WR", "WR", "WR", "TE"]
    return [
        {
            "slate_id": slate_id,
            "row_ord": row_ord,
            "position": position,
            "salary_raw": salary,
            "avg_points_raw": "10.3",
        }
        for row_ord, (position, salary) in enumerate(
            zip(positions, salaries, strict=True)
        )
    ]


def random_pool(seed: int, sizes=(2, 5, 6, 3, 2)) -> list[dict]:
    """Generate a slate of usable rows. The seed selects the salary, score and team distributions."""
    rng = random.Random(seed)
    salary_fn = rng.choice(
        [
            lambda: rng.randrange(25, 90) * 100.0,
            lambda: rng.randrange(250_000, 900_000) / 100,
            lambda: rng.choice([5000.0, 6000.0]),
            lambda: rng.choice(
                [-100.0, 0.0, 4000.5, 5555.55, 7000.0, 9100.0, 60_000.0]
            ),
        ]
    )
    points_fn = rng.choice(
        [
            lambda salary: round(salary / 400 + rng.gauss(0, 4), 2),
            lambda salary: round(salary * 0.003 - 4, 5),
            lambda salary: float(rng.randrange(-2, 2)),
            lambda salary: 0.0,
        ]
    )
    teams = rng.choice(
        [
            ["A", "B", "C", "D"],
            ["A", "A", "A", "B", "B", None],
            ["A", "B", "C"],
            list("ABCDEFGHIJ"),
        ]
    )
    positions = [
        name
        for name, n in zip(["QB", "RB", "WR", "TE", "DST"], sizes)
        for _ in range(n)
    ] + ["K", "qb", None]
    rng.shuffle(positions)
    pool = []
    for row_ord, position in enumerate(positions):
        salary = salary_fn()
        points = points_fn(salary)
        pool.append(
            {
                "slate_id": seed,
                "row_ord": row_ord,
                "position": position,
                "team": rng.choice(teams),
            }
            | {
                "name": "".join(rng.choices("abcde", k=2)),
                "salary": salary,
                "avg_points": points,
                "score": points,
            }
            | {"salary_raw": repr(salary), "avg_points_raw": repr(points)}
        )
    return pool


def to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(to_arrow_table(table, rows))


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write the tables to an input directory as Parquet files and return its path."""
    directory.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), directory / f"{table}.parquet")
    return str(directory)


def write_landing_file(landing_dir: Path, table: str, rows: list[dict]) -> None:
    """Add a new Parquet file to the table's landing directory."""
    (landing_dir / table).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        landing_dir / table / f"{len(list((landing_dir / table).iterdir()))}.parquet",
    )
