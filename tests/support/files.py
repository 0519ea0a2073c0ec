"""Reference parser that reads downloaded files one at a time with the standard library ``csv`` module."""

from __future__ import annotations

import csv
import io
import math
import re
import sys

from slatewright.sources.downloads import HEADERS

csv.field_size_limit(sys.maxsize)

# Unicode private-use characters: a placeholder for a bare carriage return and an end-of-file sentinel.
_RETURN, _END = chr(0xE000), chr(0xE001)


def split_csv(body: str) -> list[list[str]] | None:
    """Split CSV text into records, or return None if it has an unterminated quote."""
    text = re.sub(r"\r(?!\n)", _RETURN, body.removeprefix(chr(0xFEFF)))
    *records, last = [
        record
        for record in csv.reader(io.StringIO(f"{text}\n{_END}", newline=""))
        if record
    ]
    return (
        [[field.replace(_RETURN, "\r") for field in record] for record in records]
        if last == [_END]
        else None
    )


def parse_file(file: dict) -> dict:
    """Parse a ``player_files`` row and return it with ``status``, ``header`` and ``records`` added."""
    csv_rows = split_csv(file["body"] or "")
    if file["http_status"] is None or file["http_status"] >= 400:
        status = "failed"
    elif csv_rows == []:
        status = "empty"
    elif csv_rows is None or max(map(len, csv_rows)) > len(csv_rows[0]):
        status = "malformed"
    else:
        status = "readable" if "Game Info" in csv_rows[0] else "no_game_info"
    header, *data_rows = csv_rows if status == "readable" else [[]]
    records = [
        _record(file, header, row_ord, fields)
        for row_ord, fields in enumerate(data_rows)
    ]
    return file | {"status": status, "header": header, "records": records}


def _record(file: dict, header: list[str], row_ord: int, fields: list[str]) -> dict:
    raw_values = {
        name: (fields + [""] * len(header))[header.index(name)] or None
        for name in header
    }
    record = {column: raw_values.get(name) for column, name in HEADERS.items()}
    id_match = re.fullmatch("[0-9]+", record["source_id"] or "")
    record["source_id"] = (
        int(id_match[0]) if id_match and int(id_match[0]) < 2**63 else None
    )
    salary = number((record["salary_raw"] or "").replace(",", ""))
    points = number(record["avg_points_raw"])
    is_available = "In Progress" not in (record["game_info"] or "")
    return record | {
        "file_id": file["file_id"],
        "slate_id": file["slate_id"],
        "row_ord": row_ord,
        "written": raw_values,
        "salary": salary,
        "avg_points": points,
        "available": is_available,
        "usable": is_available and salary is not None and points is not None,
    }


def number(text: str | None) -> float | None:
    try:
        value = (
            float(text)
            if re.fullmatch(r"[-+.eE\d\s]+", text or "", re.ASCII)
            else math.nan
        )
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def age(file: dict) -> tuple:
    return file["fetched_at"], file["file_id"]


def current_by_slate(files: list[dict]) -> dict[int, dict]:
    return {
        file["slate_id"]: file
        for file in sorted(files, key=age)
        if file["status"] != "failed"
    }


def get_training_rows(file: dict) -> list[dict]:
    """Return the records used to fit a file's models."""
    return [
        record
        for record in file["records"]
        if record["usable"] and "Name" in file["header"]
    ]
