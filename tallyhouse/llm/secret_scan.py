"""Detect and redact secrets using regex patterns and the names that literals are assigned to.

The lexer pairs each literal with the most sensitive name it is assigned to, directly or through
other constants. A pair's score is the name's weight times the literal's secret likelihood. Rows are
scanned independently, so there is no shuffle, and a single-pass regex prefilter skips texts that
contain neither a secret pattern nor a sensitive name.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.assignments import URL_PASSWORD_PATTERN, name_literal_pairs
from tallyhouse.llm.corpus import pack_rows, unpack_rows

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}
LITERAL_KIND = "literal"

# Confidence that a name ending in these words holds a secret.
SENSITIVE_NAMES = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "secret key": 1.0,
    "private key": 1.0,
    "signing key": 1.0,
    "encryption key": 1.0,
    "access key": 1.0,
    "api key": 1.0,
    "apikey": 1.0,
    "token": 0.9,
    "pwd": 0.9,
    "pass": 0.8,
    "pw": 0.8,
    "credential": 0.8,
    "credentials": 0.8,
    "authorization": 0.8,
    "auth": 0.7,
    "salt": 0.6,
    "key": 0.5,
}
# Matches entire values that are placeholders, secret locations (URLs, paths) or auth scheme prefixes.
PLACEHOLDER_PATTERN = (
    r"(?is)\A(?:(.)\1*+|<.*>|\{\{.*\}\}|%\(?\w+[%)]s?|\W*+|null|none|true|false|undefined|required"
    r"|(?:bearer|basic|token) ?|(?:https?://[^@]*|[.~]*/[a-z_./-]*)"
    r"|(?:your|enter|insert)[ _-].*|.*(?:change[_-]?me|placeholder|redacted).*)\z"
)
CHARACTER_CLASSES = ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s.-]")

_NAME_PART_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "stop": pa.int32(),
            "match_start": pa.int32(),
            "name": pa.string(),
            "weight": pa.float64(),
            "value": pa.string(),
            "quoted": pa.bool_(),
            "value_chars": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class SecretRules:
    """Name weights and thresholds for classifying literals as secrets.

    A literal must score at least ``min_score`` and be part of a value of at least ``min_chars``
    characters.
    """

    names: Mapping[str, float] = field(default_factory=SENSITIVE_NAMES.copy)
    min_score: float = 0.5
    min_chars: int = 6

    def weigh(self, name: str) -> float:
        """Return the weight of a snake, kebab or camel case name's last words, ignoring digits."""
        words = [word.lower() for word in _NAME_PART_RE.findall(name)]
        return max(
            self.names.get(" ".join(words[-n_words:]), 0.0) for n_words in (1, 2, 3)
        )


DEFAULT_RULES = SecretRules()


def scan_secrets(docs: DataFrame, rules: SecretRules = DEFAULT_RULES) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``stop``, ``name`` and ``score`` of each finding.

    Spans are zero-based code point offsets, ``stop`` exclusive, and cover the value without its
    name or quotes. Each of the ``SECRET_PATTERNS`` yields its leftmost non-overlapping matches with
    a score of 1. Findings detected only by the lexer have kind ``literal`` and include the name
    they are assigned to. Findings are sorted by start, then by kind (pattern order, ``literal``
    last). An additional field, ``match_start``, is the offset of the full match: the start of the
    name for ``assign``, and ``start`` for the other kinds.

    Texts are scanned in full regardless of length, and a null text has no findings. Rows are
    scanned independently, so null ids and duplicate rows are allowed. An existing ``secrets``
    column is overwritten, and empty input returns no rows.
    """
    return unpack_rows(_with_secrets(docs, rules), secrets="secrets")


def redact_secrets(
    docs: DataFrame, rules: SecretRules = DEFAULT_RULES, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each group of overlapping or adjacent findings in ``text`` with a single ``mask``.

    A null text stays null. Other edge cases are handled as in ``scan_secrets``.
    """

    def mask_spans(text: str, spans: list[dict]) -> str:
        segments, cursor = [], 0
        for span in spans:
            if span["start"] > cursor or not segments:
                segments += [text[cursor : span["start"]], mask]
            cursor = max(cursor, span["stop"])
        return "".join([*segments, text[cursor:]])

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), secrets.to_pylist(), strict=True)
        return pa.array(
            [text and mask_spans(text, spans) for text, spans in rows], pa.string()
        )

    text_to_redact = F.when(F.size("secrets") > 0, F.make_valid_utf8("row.text"))
    redacted_text = F.coalesce(redact_udf(text_to_redact, "secrets"), "row.text")
    scanned_df = _with_secrets(docs, rules)
    return unpack_rows(
        scanned_df.withColumn("row", F.col("row").withField("text", redacted_text))
    )


def _with_secrets(docs: DataFrame, rules: SecretRules) -> DataFrame:
    """Return the packed rows with a ``secrets`` column."""

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_udf(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, "|".join(prefilter_patterns)), texts, None
        )
        return pa.array(
            [_scan_text(t, rules) if t else [] for t in candidates.to_pylist()],
            _FINDINGS_TYPE,
        )

    def score_finding(finding: Column) -> Column:
        score = F.when(
            finding["kind"] == LITERAL_KIND,
            finding["weight"] * _score_literal(finding, rules),
        )
        fields = (
            finding[name].alias(name) for name in ("kind", "start", "stop", "name")
        )
        match_start = F.coalesce(finding["match_start"], finding["start"]).alias(
            "match_start"
        )
        return F.struct(*fields, score.otherwise(1.0).alias("score"), match_start)

    name_suffixes = "|".join(
        sorted({re.escape(name.split()[-1]) for name in rules.names})
    )
    patterns = (pattern for pattern, _ in SECRET_PATTERNS.values())
    prefilter_patterns = [
        f"(?i:{name_suffixes})(?:[^a-z]|$)",
        URL_PASSWORD_PATTERN,
        *patterns,
    ]
    packed_df = pack_rows(docs, scan_udf(F.make_valid_utf8("text")).alias("found"))
    secrets = F.filter(
        F.transform("found", score_finding), lambda s: s["score"] >= rules.min_score
    )
    return packed_df.select("row", secrets.alias("secrets"))


def _scan_text(text: str, rules: SecretRules) -> list[dict]:
    """Return the pattern matches, plus any other literals assigned to a sensitive name."""
    findings = [
        {
            "kind": kind,
            "start": match.start(1),
            "stop": match.end(1),
            "match_start": match.start(),
        }
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    matched_spans = {(finding["start"], finding["stop"]) for finding in findings}
    for target, weight, (start, stop, quoted) in name_literal_pairs(text, rules.weigh):
        if (start, stop) not in matched_spans:
            location_fields = {
                "kind": LITERAL_KIND,
                "start": start,
                "stop": stop,
                "name": target.name,
            }
            value_fields = {
                "value": text[start:stop],
                "value_chars": max(target.chars, stop - start),
            }
            findings.append(
                location_fields | value_fields | {"weight": weight, "quoted": quoted}
            )
    return sorted(findings, key=lambda finding: finding["start"])


def _score_literal(literal: Column, rules: SecretRules) -> Column:
    """Score how likely a literal is to be a secret, from 0 to 1.

    The score increases with the number of character classes and the length of the enclosing value.
    Unquoted words and numbers score 0, as they are usually prose, settings or variable references.
    """
    value = literal["value"]
    n_chars = literal["value_chars"]
    is_bare_token = ~literal["quoted"] & value.rlike(r"\A(?:[\p{L}_.:!?-]+|[0-9.]+)\z")
    n_classes = sum(value.rlike(pattern).cast("int") for pattern in CHARACTER_CLASSES)
    score = F.least(
        F.lit(1.0), 0.25 + 0.15 * n_classes + F.least(n_chars, F.lit(32)) / 80
    )
    is_excluded = (
        is_bare_token | (n_chars < rules.min_chars) | value.rlike(PLACEHOLDER_PATTERN)
    )
    return F.when(is_excluded, 0.0).otherwise(score)
