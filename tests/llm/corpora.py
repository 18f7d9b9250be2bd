"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

type Doc = tuple[int | None, str | None]

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id tag row size digest rank of draw range spans cut label edits a.b".split()
)
# Two texts with the same 32-bit hash.
HASH_COLLISION_TEXTS = [
    "8b14fa9770cf2b626fd730199bac7ab6",
    "la " * 45 + "d4a7ff69c4423f723fba337c658b32eb",
]
_SYLLABLES = "ka lo mi nu pe ra si tö vu wé xa zo ban dor fil gum".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholders."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Return documents with unique IDs covering duplicates, near-duplicates and edge cases."""
    base = generate_text(1, 120)
    passage = generate_text(2, 55)
    texts = [
        *(
            base,
            base,
            base.upper(),
            base.replace(" ", " \t\r\n"),
            replace_random_words(base, 3, 2),
            base[:400],
        ),
        *(
            f"{generate_text(n, 30)} {passage}\n{generate_text(n + 50, n)}"
            for n in range(4, 12)
        ),
        *(
            None,
            None,
            "",
            " \n\v\f",
            "one",
            "ONE",
            "one two",
            "onetwo",
            "no break",
            "\0",
        ),
        *(
            "la " * 300,
            "a" * 999,
            "ab" * 200,
            "\U0001f600" * 60,
            f"{passage} {passage}",
        ),
        *(
            generate_text(20, 19),
            generate_text(20, 19),
            generate_text(21, 20),
            generate_text(21, 20),
            "q" * 99,
            "q" * 99,
        ),
    ]
    ids = random.Random(0).sample(range(-20, 80), len(texts))
    return list(zip(ids, texts, strict=True))


def documents(docs: Sequence[Doc], partitions: int = 3) -> DataFrame:
    """Build a repartitioned DataFrame of documents, with extra columns to expose name conflicts."""
    df = make_df("doc_id long, text string", docs).repartition(partitions)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_extra_columns_preserved(df: DataFrame) -> None:
    """Assert that the extra columns added by ``documents`` are unchanged in every row."""
    distinct_rows = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES))
        .distinct()
        .collect()
    )
    assert [list(row) for row in distinct_rows] == [CONFLICTING_COLUMN_NAMES]
