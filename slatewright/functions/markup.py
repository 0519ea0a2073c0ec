"""Extract script content from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMENT = r"<!--.*?(?:-->|\z)"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_SCRIPT = rf"<script(?=[\s/>]){_ATTRIBUTES}(?:>(.*?)</script(?=[\s/>])[^>]*+>|.*+)"


def extract_script_bodies(html: Column) -> Column:
    """Return the content of each script element, in document order.

    Comments and scripts are matched in a single pass, so the delimiters of one are ignored inside the other.
    A comment or an unclosed script yields an empty string in the result.
    """
    return F.regexp_extract_all(html, F.lit(f"(?is){_COMMENT}|{_SCRIPT}"))
