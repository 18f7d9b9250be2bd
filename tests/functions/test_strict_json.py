"""Test the JSON expressions against Python's json module. The malformed documents are synthetic."""

import json
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import strict_json
from tests.support import make_df

DOCUMENTS = [
    '{"a": 1, "b": "two"}',
    ' {"a":"x","a":-20}\r\n',
    '{"a": 5, "a": null}',
    '{"\\u0061": "\\"\\\\\\n\\ud83d\\ude42", "A": 3}',
    '{"a": 1.50, "b": {"a": 1, "a": 2}}',
    '{"a": -1E+3, "b": true}',
    '{"a": 0, "b": ""}',
    '{"a": "7", "b": "it\'s"}',
    '{"a": "\'", "b": "1\'"}',
    '{"a": 123456789012345678901234567890123456789012345}',
    '{"a": [1.0, "x, \'y", {"z": [], "k": "a,"}, null, "\\"\'", ""], "b": false}',
    '{"b": {"a": "nested"}}',
    '{"\\u0061" : "escaped key", "c\\":": ["\\":", 1]}',
    '[{"a": 1}]',
    '"a"',
    "null",
    "-0.5e1",
    "{}",
    "{ }",
    '{"b": [[], {"a": "]}"}], "c": "[{,", "a": {}, "d": [1, 2]}',
]
MALFORMED_DOCUMENTS = [
    *(
        "",
        " ",
        "nul",
        "NaN",
        "Infinity",
        "01",
        "1 2",
        "1,2",
        "[1,]",
        '"open',
        "\ufeff{}",
        "{}\x0b",
    ),
    *(
        "{'a': 1}",
        "{a: 1}",
        "{1: 2}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": +1}',
        '{"a": 1.}',
    ),
    *(
        '{"a": "\t"}',
        '{"a": "\\x"}',
        '{"b": "\\\'"}',
        '{"b": ["\\u12"]}',
        '{"a": 1 /* c */}',
    ),
    *(
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1}]}',
        '{"a": 1},{"seal":"0"}]}',
        '{"a": 1}],"x":[{}',
    ),
    *(
        '1],"items":[2',
        '{}],"items":[{"id":5}',
        '1,"c":2',
        '1},"b":{"c":2',
        "1],[2",
        '"',
        '{"a":"',
    ),
]


class RawJsonNumber(str):
    """The source text of a JSON number."""


def parse(text: str | None) -> list:
    """Return the parsed value in a one-element list, or an empty list if the JSON is malformed."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return [
            json.loads(
                text,
                parse_int=RawJsonNumber,
                parse_float=RawJsonNumber,
                parse_constant=reject_constant,
            )
        ]
    except (TypeError, ValueError):
        return []


def compute_expected_properties(text: str | None) -> tuple:
    is_object = [type(value) for value in parse(text)] == [dict]
    members = parse(text)[0] if is_object else {}
    value = members.get("a")
    number = value if type(value) is RawJsonNumber else None
    strings = [members[key] for key in "ab" if type(members.get(key)) is str]
    return (
        bool(parse(text)),
        is_object,
        [key for key in "ab" if key not in members],
        sorted(members) if is_object else None,
        value if type(value) is str else None,
        number,
        number if re.fullmatch("-?[1-9][0-9]*", number or "") else None,
        next(filter(None, strings), None),
    )


def assert_matches_python_json(texts: list[str | None]) -> None:
    text, members = F.col("text"), F.col("members")
    df = make_df("text string", zip(texts))
    parsed_df = df.withColumn("members", strict_json.object_members(text))
    rows = parsed_df.select(
        text,
        strict_json.is_json(text),
        members.isNotNull(),
        strict_json.missing_keys(strict_json.object_keys(text), F.lit(["a", "b"])),
        F.array_sort(F.array_distinct(strict_json.member_keys(members))),
        strict_json.string_member(members, "a"),
        strict_json.number_member(members, "a"),
        strict_json.nonzero_integer_member(members, "a"),
        strict_json.first_nonempty_member(members, "a", "b"),
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[1:]) == compute_expected_properties(row.text), row.text


def test_valid_and_malformed_documents_match_python_json():
    assert not any(map(parse, MALFORMED_DOCUMENTS))
    assert_matches_python_json([None, *DOCUMENTS, *MALFORMED_DOCUMENTS])


def test_fuzzed_documents_match_python_json():
    rng = random.Random(0)
    # Skip the document with a surrogate pair: a lone surrogate cannot be encoded as UTF-8.
    originals = [document for document in DOCUMENTS if "\\ud83d" not in document]

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *"{}[]\"\\',:-.e01 \n"])
            text = text[:pos] + replacement + text[pos + rng.randrange(2) :]
        return text

    assert_matches_python_json([mutate(rng.choice(originals)) for _ in range(20_000)])


SCALARS = st.none() | st.booleans() | st.integers() | st.floats() | st.text()
KEYS = st.sampled_from(["a", "b", "first", "second", "malformed"]) | st.text(max_size=2)
VALUES = st.recursive(
    SCALARS, lambda children: st.lists(children) | st.dictionaries(KEYS, children)
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.dictionaries(KEYS, VALUES, max_size=4), min_size=3), st.booleans())
def test_generated_objects_match_python_json(objects, ascii_only):
    assert_matches_python_json(
        [json.dumps(value, ensure_ascii=ascii_only) for value in objects]
    )


def test_long_documents_are_parsed_without_truncation():
    long_text = json.dumps(
        {"b": '\\"é' * 200_000, "c": [1, *[None] * 50_000], "a": "end"}
    )
    assert_matches_python_json(
        [long_text, long_text[:-1], long_text[:300_001], "9" * 2000]
    )


def test_handles_deep_nesting_and_long_keys():
    nested = '[0,{"a":' * 1100 + "1" + "}]" * 1100
    key = '\\"é' * 30_000
    texts = [
        nested,
        f'{{"b":{nested},"a":7}}',
        f'{{"a":{nested}}}',
        f'{{"{key}":{{"{key}":1}},"a":"x"}}',
    ]
    malformed = [text[:-2] + text[-1] for text in texts] + [
        f'{{"{key}\\x":1}}',
        f'["{key}":1]',
    ]
    assert all(map(parse, texts)) and not any(map(parse, malformed))
    assert_matches_python_json(texts + malformed)


@pytest.mark.parametrize(
    "value, expected",
    [
        ('"caf\\u00e9 \\"x\\""', 'café "x"'),
        ('""', ""),
        ("1.50", "1.50"),
        ("true", "true"),
        ('{"1\'": false}', '{"1\'":false}'),
        ("null", None),
        pytest.param("[ " * 5000 + "]" * 5000, "[" * 5000 + "]" * 5000, id="deep"),
        ('{ "z": [1e2, "a b"], "a": {} }', '{"z":[1e2,"a b"],"a":{}}'),
        ('["1\'", {"\'": "x,"}]', '["1\'",{"\'":"x,"}]'),
    ],
)
def test_member_text_preserves_literals_and_key_order(value, expected):
    df = make_df("text string", [(f'{{"name": 0, "name": {value}}}',)])
    parsed_df = df.select(strict_json.object_members(F.col("text")).alias("members"))
    assert (
        parsed_df.select(strict_json.member_text(F.col("members"), "name")).first()[0]
        == expected
    )


def test_json_object_keeps_null_fields_and_embeds_documents():
    rows = [('a"\\\n}', ' [1, {"k": 2}] '), (None, "{'k': 2}"), ("é", None)]
    json_col = strict_json.json_object(
        {"note": F.col("note")}, documents={"doc": F.col("doc")}
    )
    actual = make_df("note string, doc string", rows).select(json_col).collect()
    assert [json.loads(text) for (text,) in actual] == [
        {"note": 'a"\\\n}', "doc": [1, {"k": 2}]},
        {"note": None, "doc": None},
        {"note": "é", "doc": None},
    ]


def test_documents_rejected_by_variant_parser_match_python_json():
    objects = [
        text.strip()
        for text in DOCUMENTS + MALFORMED_DOCUMENTS
        if text.strip().startswith('{"')
    ]
    assert_matches_python_json(
        ['{"z": [{}, [1, 2]], "z": 0, ' + text[1:] for text in objects]
    )


@pytest.mark.parametrize("start", ["{", '{"z": 0, "z": 0, '], ids=["parsed", "cut"])
def test_double_member_casts_only_json_numbers(start):
    numbers = ["7", "-0.1", "72.50", "1E+3", "9" * 30, "0." + "3" * 50]
    non_numbers = ['"7"', '"NaN"', "true", "null", "[1]", "{}"]
    df = make_df(
        "text string", [(f'{start}"a": {value}}}',) for value in numbers + non_numbers]
    )
    parsed_df = df.select(strict_json.object_members(F.col("text")).alias("members"))
    doubles = parsed_df.select(
        strict_json.double_member(F.col("members"), "a")
    ).collect()
    assert [value for (value,) in doubles] == [
        *map(float, numbers),
        *[None] * len(non_numbers),
    ]


@pytest.mark.parametrize("start", ["{", '{"a": 0, '], ids=["parsed", "cut"])
def test_wide_object_is_parsed_in_linear_time(start):
    text = (
        start
        + "".join(f'"k{n}": [{n}, {{}}], ' for n in range(150_000))
        + '"a": "end"}'
    )
    parsed_df = make_df("text string", [(text,)]).select(
        strict_json.object_members(F.col("text"))
    )
    start_time = time.monotonic()
    assert (
        parsed_df.select(strict_json.string_member(F.col("col"), "a")).first()[0]
        == "end"
    )
    assert time.monotonic() - start_time < 60
