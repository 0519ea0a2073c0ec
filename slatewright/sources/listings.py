"""Parse lobby listings, the JSON documents that list the available draft groups (slates)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements are read as strings and parsed field by field, so a type mismatch nulls only the affected field.
LISTING_SCHEMA = "draftGroups array<string>"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches the opening quote of a JSON string whose contents could be mistaken for an object once unquoted.
_QUOTED_OBJECT_PATTERN = r'"(?=(?:\s|\\[nrt])*+\{)'


def draft_groups(listings_df: DataFrame) -> DataFrame:
    """Explode each listing's ``draftGroups`` into one row per element, with a zero-based ``ordinal``.

    Ids and game counts that are not JSON integers become null. Invalid JSON payloads produce no rows.
    """
    # from_json ignores trailing text and returns partial results for malformed input. To detect both, append a
    # sentinel: the payload is valid only if the sentinel is parsed as the next array element.
    wrapped = F.concat(
        F.lit("["),
        F.regexp_replace("payload", _QUOTED_OBJECT_PATTERN, '"_'),
        F.lit(', {"_whole": true}]'),
    )
    documents = F.from_json(
        wrapped, f"array<struct<{LISTING_SCHEMA}, _whole boolean>>", _STRICT_JSON
    )
    is_valid = (F.array_size("documents") == 2) & F.get("documents", 1)["_whole"]
    groups = F.when(is_valid, F.get("documents", 0)["draftGroups"])
    return (
        listings_df.select("listing_id", documents.alias("documents"))
        .select("listing_id", F.posexplode(groups).alias("ordinal", "element"))
        .select(
            "listing_id",
            "ordinal",
            _parse_integer_field("draftGroupId").alias("slate_id"),
            _parse_integer_field("gameCount").alias("game_count"),
        )
    )


def select_group_at_index(listings_df: DataFrame, index: int = 0) -> DataFrame:
    """Return each listing with the ``slate_id`` of its draft group at ``index``, or null if there is none."""
    selected_df = (
        draft_groups(listings_df)
        .filter(F.col("ordinal") == index)
        .select("listing_id", "slate_id")
    )
    return listings_df.select("listing_id").join(selected_df, "listing_id", "left")


def _parse_integer_field(name: str) -> Column:
    return F.from_json("element", f"{name} bigint")[name]
