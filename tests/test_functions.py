"""Edge-case tests for column expressions on text. The malformed CSV, markup and names are synthetic."""

import random
import re
import sys
import unicodedata

import pyarrow as pa
from pyspark.sql import functions as F
from slatewright.functions.csv_text import (
    has_unclosed_quote,
    split_fields,
    split_records,
)
from slatewright.functions.markup import extract_script_bodies
from slatewright.functions.names import normalize_name, typed_names
from slatewright.functions.numbers import safe_divide, to_number
from tests.support.files import number, split_csv


def evaluate(spark, expression, values: list) -> list:
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()


def assert_maps(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def random_strings(tokens: list[str], max_tokens: int, count: int = 5_000) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(max_tokens + 1)))
        for _ in range(count)
    ]


def test_to_number_accepts_only_finite_decimals(spark):
    valid = {
        "5200": 5200,
        " 52e2\t": 5200,
        "5.": 5,
        ".5": 0.5,
        "+0": 0,
        "-1.5E-1": -0.15,
        "7\n": 7,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        " ",
        "$5",
        "5d",
        "1.5f",
        "inf",
        "NaN",
        "12,5",
        "0x1p3",
        "1e999",
        "9" * 400,
        "５",
        "5\x1f",
        ".",
    ]
    assert_maps(spark, to_number, valid | dict.fromkeys(invalid))
    texts = random_strings(list("0159.eE+- \n\vdf,"), 6)
    assert evaluate(spark, to_number, texts) == list(map(number, texts))


def test_safe_divide_returns_null_for_non_finite_results(spark):
    assert_maps(
        spark,
        lambda value: safe_divide(F.lit(1e300), value),
        {0.0: None, 1e-300: None, -1e300: -1.0},
    )


def test_normalize_name(spark):
    cases = {
        "José Núñez": "jose nunez",
        unicodedata.normalize("NFD", "José"): "jose",
        "Ab-Cd 3 Jr.": "abcd jr",
        "  Abe \t\x1c Archer ": "abe archer",
        "Søren\N{NO-BREAK SPACE}Łuk": "sren uk",
        "ﬁnn Ｇｒａｙ": "finn gray",
        "88": "",
        None: None,
    }
    assert_maps(spark, normalize_name, cases)
    assert evaluate(
        spark, lambda value: normalize_name(F.when(value < 0, "")), [1, 2]
    ) == [None, None]


def test_normalize_name_matches_reference_for_all_unicode_3_2_characters(spark):
    def reference_normalize(name: str) -> str:
        ascii_name = (
            unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
        )
        return " ".join(re.sub(r"[^A-Za-z\s]", "", ascii_name).split()).lower()

    characters = map(chr, range(sys.maxunicode))
    names = [
        f"a{char}b"
        for char in characters
        if unicodedata.ucd_3_2_0.category(char) not in ("Cn", "Cs", "Co")
    ]
    assert evaluate(spark, normalize_name, names) == list(
        map(reference_normalize, names)
    )


def test_typed_names_drops_only_blank_entries(spark):
    whitespace = " \N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\x1d\x85"
    cases = {
        None: [],
        " , ,": [],
        f"{whitespace},88": ["88"],
        '"Archer, Abe",x,x': ['"Archer', ' Abe"', "x", "x"],
    }
    assert_maps(spark, typed_names, cases)


def read_csv(document):
    records = split_records(document)
    is_unclosed = has_unclosed_quote(F.try_element_at(records, F.lit(-1)))
    return F.when(~is_unclosed.eqNullSafe(True), F.transform(records, split_fields))


def test_csv_parsing_matches_python_csv_reader(spark):
    documents = random_strings(
        ["a", "b ", ",", '"', '"', "\n", "\r\n", "\r", "\N{BYTE ORDER MARK}", "\x85"],
        10,
        20_000,
    )
    assert dict(zip(documents, evaluate(spark, read_csv, documents))) == {
        text: split_csv(text) for text in documents
    }


def test_csv_parsing_handles_very_long_fields_and_records(spark):
    documents = [
        '"' + 'x"",\n' * 100_000 + '",end',
        '"a",' * 100_000,
        "\n" * 100_000,
        "a\r" * 100_000,
    ]
    assert evaluate(spark, read_csv, documents) == list(map(split_csv, documents))


def test_extract_script_bodies(spark):
    cases = {
        '<SCRIPT data-x="a>b">one</ScRiPt ><script>two</script>': ["one", "two"],
        "<!-- <script>hidden</script> --><script>shown</script>": ["shown"],
        "<script><!-- kept</script><script>too --></script>": ["<!-- kept", "too -->"],
        "<scripted>no</scripted><script>a</scripts>b</script>": ["a</scripts>b"],
        "<script>never closed": [],
        "<!-- never closed <script>x</script>": [],
        "<script>" * 50_000: [],
    }
    assert_maps(
        spark, lambda html: F.array_remove(extract_script_bodies(html), ""), cases
    )
