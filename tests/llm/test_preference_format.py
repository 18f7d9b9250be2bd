"""Tests for preference pair formatting. All chat turns are synthetic test data."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.preference_format import ChatTemplate, format_preferences
from tests.support import to_multiset, executed_plan, make_df

MINIMAL_TEMPLATE = ChatTemplate("<", ">", ";", trained_role="a", unknown_role="?")
PARAMETRIZE_PART_TURNS = pytest.mark.parametrize("part_turns", [None, 2000])


def turns(rows):
    df = make_df("conv_id long, turn long, role string, text string", rows)
    return df.withColumns(
        {name: F.lit(0) for name in ("pair", "side", "position", "content")}
    )


def test_common_prefix_becomes_prompt_and_responses_are_unmasked():
    shared = [(1, 0, "system", "Be brief."), (1, 1, "user", "Größe?")]
    chosen = [
        *shared,
        (1, 2, "assistant", "Ten."),
        (1, 3, "user", "Sure?"),
        (1, 4, "assistant", "Yes."),
    ]
    result = format_preferences(
        turns(chosen), turns([*shared, (1, 2, "assistant", "No.")])
    )
    (pair,) = result.collect()
    assert pair.prompt == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nGröße?<|im_end|>\n"
    )
    assert pair.rejected == "<|im_start|>assistant\nNo.<|im_end|>\n"
    assert [pair.chosen[a:b] for a, b in pair.chosen_mask] == [
        "Ten.<|im_end|>\n",
        "Yes.<|im_end|>\n",
    ]
    assert (
        pair.prompt_turns,
        pair.chosen_turns,
        pair.rejected_turns,
        pair.trainable,
    ) == (
        2,
        3,
        1,
        True,
    )
    assert "Python" not in executed_plan(result)


@PARAMETRIZE_PART_TURNS
def test_formats_edge_case_pairs(part_turns):
    long_text = "x" * 2_000_000
    chosen = [
        (1, 0, "u", "same"),
        (2, 0, "a", "only"),
        (None, None, "a", long_text),
        (None, 5, None, None),
    ]
    chosen += [
        (3, 0, "u", "q"),
        (3, 0, "u", "q"),
        (3, 1, "a", "more"),
        (4, 0, "u", "b"),
        (4, 0, "a", "c"),
    ]
    rejected = [
        (1, 7, "u", "same"),
        (None, 0, None, ""),
        (None, 1, "a", "no"),
        (3, 0, "u", "q"),
    ]
    rejected += [(4, 0, "a", "d"), (4, 1, "u", "b")]
    result = format_preferences(
        turns(chosen), turns(rejected), MINIMAL_TEMPLATE, part_turns
    )
    assert to_multiset(
        result, "conv_id", "prompt", "chosen", "rejected", "trainable"
    ) == to_multiset(
        [
            (1, "<u>same;", "", "", False),
            (2, "", "<a>only;", "", False),
            (3, "<u>q;", "<a>more;", "", False),
            (4, "", "<a>c;<u>b;", "<a>d;<u>b;", True),
            (None, "<?>;", f"<a>{long_text};", "<a>no;", True),
        ]
    )


def test_splits_long_conversation_into_parts_losslessly():
    chosen = [(1, n, "ua"[n % 2], f"t{n}") for n in range(3000)]
    rejected = [
        (1, n, role, text + "!" * (n == 1751)) for _, n, role, text in chosen[:2500]
    ]
    shuffled = random.Random(0).sample(chosen, len(chosen))
    parts = (
        format_preferences(turns(shuffled), turns(rejected), MINIMAL_TEMPLATE, 100)
        .orderBy("part")
        .collect()
    )
    expected = {
        "prompt": chosen[:1751],
        "chosen": chosen[1751:],
        "rejected": rejected[1751:],
    }
    assert len(parts) == 30
    for name, rows in expected.items():
        assert "".join(part[name] for part in parts) == "".join(
            f"<{r}>{t};" for *_, r, t in rows
        )
    unmasked = [
        part.chosen[start:stop] for part in parts for start, stop in part.chosen_mask
    ]
    assert unmasked == [f"t{n};" for n in range(1751, 3000, 2)]


@PARAMETRIZE_PART_TURNS
def test_variable_length_pairs_match_turn_by_turn_reference(part_turns):
    rng = random.Random(0)
    sides = ([], [])
    expected = []

    def generate_turns(count):
        return [
            (rng.choice("ua"), rng.choice(["x", "y", "é" * 3, ""]))
            for _ in range(count)
        ]

    def render(section):
        return "".join(f"<{role}>{text};" for role, text in section)

    for conv_id, length in enumerate([1030, *rng.choices(range(1, 5), k=60)]):
        prefix = generate_turns(length)
        pair = [prefix + generate_turns(rng.randrange(4)) for _ in sides]
        for rows, conversation in zip(sides, pair, strict=True):
            rows += [(conv_id, n, *turn) for n, turn in enumerate(conversation)]
        prompt = commonprefix(pair)
        suffixes = [conversation[len(prompt) :] for conversation in pair]
        responses = [
            [f"{text};" for role, text in suffix if role == "a"] for suffix in suffixes
        ]
        expected.append(
            (
                conv_id,
                render(prompt),
                *map(render, suffixes),
                *responses,
                all(responses),
            )
        )

    actual = []
    for row in format_preferences(
        *map(turns, sides), MINIMAL_TEMPLATE, part_turns
    ).collect():
        responses = (
            [row[s][a:b] for a, b in row[f"{s}_mask"]] for s in ("chosen", "rejected")
        )
        actual.append(
            (
                row.conv_id,
                row.prompt,
                row.chosen,
                row.rejected,
                *responses,
                row.trainable,
            )
        )
    assert to_multiset(actual) == to_multiset(expected)


def test_empty_input_returns_no_rows():
    assert format_preferences(turns([]), turns([])).collect() == []
