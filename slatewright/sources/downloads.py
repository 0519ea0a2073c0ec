"""Read and parse downloaded player lists. Each CSV file is parsed using its own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.functions.csv_text import (
    has_unclosed_quote,
    split_fields,
    split_records,
)
from slatewright.functions.numbers import parse_id
from slatewright.operators.skew import join_lookup, repartition_by_keys, top_n_per_key
from slatewright.sources.folders import scanned_files

# Maps each output column to its header in the source CSV.
HEADERS = {
    "position": "Position",
    "name": "Name",
    "source_id": "ID",
    "salary_raw": "Salary",
    "game_info": "Game Info",
    "team": "TeamAbbrev",
    "avg_points_raw": "AvgPointsPerGame",
}
FIT_HEADERS = ["AvgPointsPerGame", "Name", "Salary"]
LINEUP_HEADERS = ["AvgPointsPerGame", "Name", "Position", "Salary"]


def is_successful_fetch() -> Column:
    """Return whether ``http_status`` is non-null and below 400."""
    return F.col("http_status").isNotNull() & (F.col("http_status") < 400)


def missing_headers(required: list[str]) -> Column:
    """Return the ``required`` headers that are missing from a parsed file."""
    return F.array_except(F.lit(required), "header")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``*.csv`` files in ``folder`` as ``player_files`` rows. Raises if the folder is missing.

    ``slate_id=<n>``, ``file_id=<n>`` and ``fetched_at=<epoch microseconds>`` are parsed from anywhere in the path.
    They default to the file name's numeric prefix, a hash of the path and the modification time, respectively.
    """
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    contents_df = files_df.select(
        F.col("_metadata.file_path").alias("uri"), "modificationTime", "content"
    )
    path = F.regexp_replace("uri", ":/+", ":/").alias("path")

    def extract_from_path(name: str) -> Column:
        return F.regexp_extract("path", rf".*{name}=(-?\d+)", 1).try_cast("bigint")

    modified_at = F.coalesce("modificationTime", F.timestamp_micros(F.lit(0)))
    # The scan skips zero-byte files, so join from its file listing to report them as empty.
    all_files_df = (
        scanned_files(files_df)
        .select(path)
        .join(contents_df.select(path, "*"), "path", "left")
    )
    return all_files_df.select(
        F.coalesce(extract_from_path("file_id"), F.xxhash64("path")).alias("file_id"),
        F.coalesce(
            extract_from_path("slate_id"),
            parse_id(F.regexp_extract("path", r"/(\d+)[^/]*\z", 1)),
        ).alias("slate_id"),
        F.coalesce(
            F.timestamp_micros(extract_from_path("fetched_at")), modified_at
        ).alias("fetched_at"),
        modified_at.alias("landed_at"),
        F.lit(200).alias("http_status"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        "path",
    )


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate downloads by ``file_id``. Parsing reuses this partitioning, so bodies are shuffled only once."""
    return top_n_per_key(
        repartition_by_keys(files_df, ["file_id"]), ["file_id"], ["landed_at"], 1
    )


def current_file_ids(files_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each slate's latest successful download without reading ``body``."""
    latest_df = (
        files_df.filter(is_successful_fetch())
        .groupBy("slate_id")
        .agg(F.max(F.struct("fetched_at", "file_id")).alias("newest"))
    )
    return latest_df.select("newest.file_id")


def current_files(files_df: DataFrame) -> DataFrame:
    """Return each slate's latest successful download, even if it cannot be parsed."""
    return deduplicate_files(
        files_df.join(current_file_ids(files_df), "file_id", "left_semi")
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``status`` and, for 'readable' files, ``header``, ``records`` and ``n_records``.

    The other statuses are 'failed', 'empty', 'malformed' (an unclosed quote, or a record with more fields than
    the header) and 'no_game_info'.
    """
    lines = F.when(is_successful_fetch(), split_records(F.col("body")))
    parsed = F.struct(
        F.transform("lines", split_fields).alias("grid"),
        has_unclosed_quote(F.try_element_at("lines", F.lit(-1))).alias("open_quote"),
    )
    header = F.get("grid", 0)
    has_extra_fields = F.array_max(
        F.transform("grid", lambda record: F.array_size(record))
    ) > F.array_size(header)
    status = (
        F.when(~is_successful_fetch(), "failed")
        .when(header.isNull(), "empty")
        .when(F.col("open_quote") | has_extra_fields, "malformed")
        .when(~F.array_contains(header, HEADERS["game_info"]), "no_game_info")
        .otherwise("readable")
    )
    is_readable = F.col("status") == "readable"
    n_records = F.array_size("grid") - 1
    return (
        repartition_by_keys(files_df, ["file_id"])
        .withColumn("lines", lines)
        # Use a generator so the split runs once per file instead of being re-evaluated in each downstream filter.
        .select("*", F.inline(F.array(parsed)))
        .withColumn("status", status)
        .withColumns(
            {
                "header": F.when(is_readable, header),
                "records": F.when(is_readable, F.slice("grid", 2, n_records)),
                "n_records": F.when(is_readable, n_records.cast("bigint")),
            }
        )
        .drop("body", "lines", "grid", "open_quote")
    )


def player_records(parsed_df: DataFrame, with_record: bool = False) -> DataFrame:
    """Explode the readable files from ``parse_files`` into one row per record, with ``row_ord`` giving file order.

    Empty and missing fields become null; all other text is unchanged. ``with_record`` adds ``record``,
    a map from each header in the file to its field value, and ``is_complete``, which is true if the file has all
    the columns required to build lineups.
    """

    def get_field(index: Column) -> Column:
        return F.nullif(F.get("fields", index.cast("int") - 1), F.lit(""))

    header_names = F.array_distinct("header")
    indexed_df = parsed_df.select(
        "file_id",
        "slate_id",
        "records",
        header_names.alias("names"),
        (F.array_size(missing_headers(LINEUP_HEADERS)) == 0).alias("is_complete"),
        F.transform(header_names, lambda name: F.array_position("header", name)).alias(
            "places"
        ),
        *(
            F.array_position("header", header).alias(column)
            for column, header in HEADERS.items()
        ),
    )
    columns = {column: get_field(F.col(column)) for column in HEADERS}
    columns["source_id"] = parse_id(columns["source_id"])
    if with_record:
        columns["record"] = F.map_from_arrays("names", F.transform("places", get_field))
        columns["is_complete"] = F.col("is_complete")
    return indexed_df.select(
        "*", F.posexplode("records").alias("row_ord", "fields")
    ).select(
        "file_id",
        F.col("row_ord").cast("bigint"),
        "slate_id",
        *(value.alias(column) for column, value in columns.items()),
    )


def whole_records(parsed_df: DataFrame) -> DataFrame:
    """Return ``player_records`` with ``other_fields``, a JSON object of the CSV columns not mapped in ``HEADERS``."""
    unmapped_fields = F.map_filter(
        "record", lambda header, _: ~header.isin(*HEADERS.values())
    )
    return (
        player_records(parsed_df, with_record=True)
        .withColumn("other_fields", F.to_json(unmapped_fields))
        .drop("record")
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Report each download's status, record count and missing headers, and whether it is its slate's current file."""
    current_df = current_file_ids(files_df).withColumn("is_current", F.lit(True))
    return join_lookup(
        parse_files(deduplicate_files(files_df)), current_df, ["file_id"], "left"
    ).select(
        "file_id",
        "slate_id",
        "status",
        "n_records",
        F.array_join(missing_headers(LINEUP_HEADERS), ",").alias("missing_columns"),
        F.col("is_current").isNotNull().alias("is_current"),
    )
