"""Secret detection with built-in Spark functions, using known patterns and a Markov model of token randomness."""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewright.llm.columns import bind_once, text_or_empty
from slatewright.llm.spans import (
    make_finding,
    merge_findings,
    map_matches,
    replace_spans,
)
from slatewright.llm.training import bounded_sample

# Token characters, grouped by class. State 0 represents any other character, as well as the start of a token.
CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/=",
    "_-.",
)
ALPHABET = "".join(CHAR_CLASSES)
_CLASS_OF_STATE = [0] + [
    class_id for class_id, chars in enumerate(CHAR_CLASSES, 1) for _ in chars
]
_NUM_STATES = len(_CLASS_OF_STATE)
# Interpolation weight of the class-level estimate in each transition probability.
_CLASS_WEIGHT = 0.3

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
_MIN_ASSIGNED_LENGTH = 6
SECRET_PATTERNS = {
    "assign": _ASSIGNMENT + "[A-Za-z0-9+/_.=-]++",
    "access": "AKIA[A-Z0-9]{16,}+",
    "hex": "[0-9a-f]{24,}+",
}

# Words common in source code identifiers, so that a model trained on a prose corpus also recognizes identifiers.
CODE_WORDS = """
    abstract access account action adapter address application array async attribute backup buffer builder cache
    callback check class client column command component config connection context controller count create current
    database default delete description display document download element error event exception execute export factory
    field file filter format function get group handler header image implementation import index input instance
    interface item java json key layout length library list load local manager maximum memory message method model
    module name network number object option output package parameter parse path payment plugin process project
    property provider public query queue reader request resource response result review schedule search security
    server service session set settings size source status storage stream string system table template test thread
    timeout type update user util validate value version view widget window workflow writer
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each state transition, for random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the per-character log-likelihood ratio of a non-empty token; positive values suggest it is random."""
        log_ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        ) / F.length(token)


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on all ``samples``: strings in ``value``, labelled by the boolean ``is_random``.

    Transitions are counted in Spark, and the number of distinct transitions is bounded. Rows with a null or empty
    value are ignored. A label with no samples gets a model based only on the character class sizes.
    """
    valid_df = samples.filter(F.col("is_random").isNotNull() & (F.col("value") != ""))
    transitions_df = valid_df.select(
        "is_random", F.explode(_encode_transitions(F.col("value"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions_df.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition, _NUM_STATES)] = count
    prob_pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(math.log(p_random / p_ordinary), 3)
            for p_random, p_ordinary in prob_pairs
        )
    )


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 200, text_column: str = "text"
) -> DataFrame:
    """Generate synthetic training samples from at most ``max_documents`` texts of an unlabelled corpus.

    Negative samples are identifiers built from three-word groups of the corpus and ``CODE_WORDS``, in common naming
    conventions. Positive samples are hashes of those groups in common key encodings.
    """
    texts_df = bounded_sample(
        documents.select(text_or_empty(text_column).alias("text")), max_documents
    )
    code_words_df = documents.sparkSession.range(1).select(
        F.lit(" ".join(CODE_WORDS * 25)).alias("text")
    )

    def chunk_into_triples(words: Column) -> Column:
        return F.array_compact(
            F.transform(
                words, lambda _, i: F.when(i % 3 == 0, F.slice(words, i + 1, 3))
            )
        )

    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{2,24}\b"), 0)
    phrases_df = texts_df.unionByName(code_words_df).select(
        F.posexplode(bind_once(words, chunk_into_triples)).alias("place", "words")
    )
    row_hash = F.xxhash64("place", "words")
    pascal_case = F.replace(F.initcap(F.array_join("words", " ")), F.lit(" "))
    identifiers = [
        *(F.array_join("words", separator) for separator in ("", "_", "-", "/", ".")),
        pascal_case,
        F.concat(pascal_case, F.pmod(row_hash, F.lit(97))),
        F.concat_ws("-", "words", F.pmod(row_hash, F.lit(2039))),
        F.upper(F.array_join("words", "_")),
    ]
    digest = F.md5(row_hash.cast("string"))
    base_64 = F.left(F.base64(F.unhex(digest)), F.lit(21))
    base_36 = F.conv(F.left(digest, F.lit(16)), 16, 36)
    random_keys = [
        base_64,
        base_64,
        F.left(digest, F.lit(16)),
        base_36,
        F.lower(base_36),
    ]

    def make_sample(variants: list[Column], is_random: bool) -> Column:
        value = F.elt(
            (F.pmod(row_hash, F.lit(len(variants))) + 1).cast("int"), *variants
        )
        return F.struct(value.alias("value"), F.lit(is_random).alias("is_random"))

    return phrases_df.select(
        F.inline(
            F.array(make_sample(identifiers, False), make_sample(random_keys, True))
        )
    )


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 12,
    min_score: float = 0.5,
    text_column: str = "text",
    min_total: float = 10.0,
) -> DataFrame:
    """Add ``secrets``, an array of spans with their ``kind`` and model ``score``, ordered by start and then by kind.

    Matches of ``SECRET_PATTERNS`` are reported regardless of score. An ``assign`` span runs from the keyword to the
    end of a value of at least six characters. Any other token of at least ``min_length`` characters is reported as
    ``random`` if it scores at least ``min_score`` per character and ``min_total`` overall, so short tokens need a
    higher per-character score. Null and empty texts have no spans. Each row is scanned independently and in full,
    without a shuffle.
    """
    text = text_or_empty(text_column)

    def find_candidates(kind: str, pattern: str) -> Column:
        def to_candidate(match: Column) -> Column:
            value, is_candidate = match["value"], F.lit(True)
            if kind == "assign":
                value = F.regexp_replace(value, f"^{_ASSIGNMENT}", "")
                is_candidate = F.length(value) >= _MIN_ASSIGNED_LENGTH
            elif kind == "random":
                is_candidate = ~value.rlike(
                    f"^(?:{'|'.join(SECRET_PATTERNS.values())})$"
                )
            return F.when(
                is_candidate,
                make_finding(kind, match, F.lit(None)).withField("value", value),
            )

        return map_matches(text, pattern, to_candidate)

    def meets_score_thresholds(token: Column) -> Column:
        return (token["score"] >= min_score) & (
            token["score"] * (token["end"] - token["start"]) >= min_total
        )

    patterns = SECRET_PATTERNS | {
        "random": f"[A-Za-z0-9+/_-]{{{min_length},}}+={{0,2}}"
    }
    candidates = merge_findings(
        [find_candidates(kind, pattern) for kind, pattern in patterns.items()]
    )
    scored = F.transform(
        candidates,
        lambda finding: finding.withField(
            "score", model.score(finding["value"])
        ).dropFields("value"),
    )
    secrets = F.filter(
        scored,
        lambda finding: (finding["kind"] != "random") | meets_score_thresholds(finding),
    )
    return documents.withColumn("secrets", secrets)


def redact_secrets(
    scanned_df: DataFrame, mask: str = "[SECRET]", text_column: str = "text"
) -> DataFrame:
    """Replace the spans detected by ``find_secrets`` with ``mask``. Null texts stay null."""
    return scanned_df.withColumn(
        text_column, replace_spans(F.col(text_column), F.col("secrets"), mask)
    )


def _encode_transitions(token: Column) -> Column:
    """Encode the transition into each character of a token as ``previous state * _NUM_STATES + state``."""

    def to_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        )

    return bind_once(
        F.transform(F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET))),
        to_transitions,
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return the probability of every transition, smoothed towards the class-level estimate."""
    state_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (source, target), count in counts.items():
        state_totals[source] += count
        class_totals[_CLASS_OF_STATE[source]] += count
        class_pair_counts[_CLASS_OF_STATE[source], _CLASS_OF_STATE[target]] += count
    class_sizes = Counter(_CLASS_OF_STATE)

    def smoothed_probability(source: int, target: int) -> float:
        source_class = _CLASS_OF_STATE[source]
        target_class = _CLASS_OF_STATE[target]
        class_prob = (
            (class_pair_counts[source_class, target_class] + 1)
            / (class_totals[source_class] + len(class_sizes))
            / class_sizes[target_class]
        )
        state_prob = (counts[source, target] + class_prob) / (state_totals[source] + 1)
        return _CLASS_WEIGHT * class_prob + (1 - _CLASS_WEIGHT) * state_prob

    return [
        smoothed_probability(source, target)
        for source in range(_NUM_STATES)
        for target in range(_NUM_STATES)
    ]
