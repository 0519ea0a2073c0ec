"""Finding personal data with built-in functions: patterns propose, checksums confirm, nearby words adjust."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.llm.columns import bind_once, text_or_empty
from slatewright.llm.spans import (
    make_finding,
    merge_findings,
    map_matches_in_context,
    replace_spans,
)

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
# Words that suggest that a number names a thing and not a person.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "version",
    "build",
    "isbn",
    "sku",
    "tracking",
    "sample",
    "dummy",
)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. A match of ``pattern`` that is ``valid`` starts from ``score``.

    Every match contains the regular expression ``cue``, which is quick to look for; other texts are not searched.
    """

    kind: str
    pattern: str
    score: float
    context_words: tuple[str, ...]
    valid: Callable[[Column], Column] = lambda value: F.lit(True)
    cue: str = "[0-9]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _weighted_sum(digits: Column, term: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(F.split(digits, "").cast("array<int>"), term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value)


def passes_luhn(digits: Column) -> Column:
    def term(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _weighted_sum(F.reverse(digits), term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """The check of an IBAN: with its first four characters moved to the end, and A to Z as 10 to 35, it leaves 1."""

    def absorb(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(account, "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), absorb) == 1


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    return bind_once(
        _extract_digits(value),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    return bind_once(
        F.replace(value, F.lit(" ")),
        lambda packed: F.length(packed).between(15, 34) & passes_mod_97(packed),
    )


def _is_routing_number(value: Column) -> Column:
    return (
        _weighted_sum(value, lambda digit, place: digit * F.lit([3, 7, 1])[place % 3])
        % 10
        == 0
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000")


# Repetitions are possessive, and matches begin only where a run of their characters begins or the last match ended.
# That finds the same matches as the plain patterns, in linear time and without recursion, also in very long runs.
# These four are scored so that no context takes them below the default threshold.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "e-mail", "mail", "contact", "write"),
        cue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("ip", "address", "host", "client", "login"),
        _is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "credit", "debit", "visa", "mastercard"),
        _is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        ("phone", "tel", "call", "mobile", "fax"),
        _is_phone,
    ),
)
# All but the first of these look like many harmless numbers, and count only with a supporting word nearby.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}"
        r"(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)\b",
        0.9,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        _is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        ("ssn", "social security", "taxpayer"),
        _is_social_security_number,
    ),
    Recognizer(
        "routing",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        0.3,
        ("routing", "aba", "bank"),
        _is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
)
RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``personal_data``: spans with their ``kind`` and ``score``, by start and then in the recognizers' order.

    Each kind's matches are leftmost and do not overlap, and one that fails its check is not tried again in part.
    A context word within ``CONTEXT_CHARACTERS`` adds ``SUPPORT`` to the score, and a doubting word takes ``DOUBT``
    away. Null and empty texts have no spans. Rows are judged one by one, whole, and without a shuffle.
    """
    text = text_or_empty(text_column)
    cues = list(dict.fromkeys(recognizer.cue for recognizer in recognizers))

    def search(present: Column) -> Column:
        found = [
            F.when(present[cues.index(each.cue)], _apply_recognizer(text, each))
            for each in recognizers
        ]
        ordered = merge_findings([F.coalesce(spans, F.array()) for spans in found])
        return F.filter(ordered, lambda found: found["score"] >= min_score)

    return documents.withColumn(
        "personal_data", bind_once(F.array(*map(text.rlike, cues)), search)
    )


def redact_personal_data(
    found: DataFrame, mask: str = "[PERSONAL]", text_column: str = "text"
) -> DataFrame:
    """Put ``mask`` in place of the spans that ``find_personal_data`` added. A null text stays null."""
    return found.withColumn(
        text_column, replace_spans(F.col(text_column), F.col("personal_data"), mask)
    )


def _apply_recognizer(text: Column, recognizer: Recognizer) -> Column:
    def judge(match: Column) -> Column:
        context = F.concat_ws(" ", match["before"], match["after"])

        def mentions(words: Sequence[str]) -> Column:
            choice = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
            return context.rlike(rf"(?i)\b(?:{choice})\b").cast("int")

        score = (
            recognizer.score
            + CONTEXT_BOOST * mentions(recognizer.context_words)
            - CONTEXT_PENALTY * mentions(NEGATIVE_CONTEXT_WORDS)
        )
        scored = make_finding(
            recognizer.kind, match, F.round(F.least(score, F.lit(1.0)), 6)
        )
        return F.when(recognizer.valid(match["value"]), scored)

    return map_matches_in_context(text, recognizer.pattern, CONTEXT_CHARACTERS, judge)
