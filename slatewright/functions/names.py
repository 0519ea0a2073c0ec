"""Normalize player names into a join key for matching user input against player lists."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _fold_unicode(names: pa.Array) -> pa.Array:
    """Fold each distinct name in a batch to lowercase ASCII. Uses Arrow because Spark has no Unicode decomposition."""
    encoded = pc.dictionary_encode(names)
    text = pc.utf8_normalize(encoded.dictionary, "NFKD")
    text = pc.replace_substring_regex(text, r"[^A-Za-z\x09-\x0d\x1c-\x20]+", "")
    text = pc.replace_substring_regex(text, r"[^A-Za-z]+", " ")
    return pc.ascii_lower(pc.ascii_trim(text, " ")).take(encoded.indices)


def normalize_name(name: Column) -> Column:
    """Normalize to lowercase ASCII letters and single spaces: "José O'Dell-Núñez 3 " becomes 'jose odellnunez'.

    Accents are stripped and ligatures expanded; digits, punctuation and letters without an ASCII base are removed.
    """
    # Marked nondeterministic only to stop Catalyst from duplicating the UDF call in every filter on its result.
    return F.arrow_udf(_fold_unicode, StringType()).asNondeterministic()(name)


def typed_names(text: Column) -> Column:
    """Return the non-blank entries of a comma-separated list, unchanged and in order; an empty array for null."""
    entries = F.split(F.coalesce(text, F.lit("")), ",")
    return F.filter(
        entries, lambda entry: entry.rlike(r"[^\p{IsWhite_Space}\x1c-\x1f]")
    )
