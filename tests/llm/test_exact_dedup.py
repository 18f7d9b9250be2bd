"""Test exact deduplication against a pure-Python reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import exact_dedup
from tallyhouse.llm.exact_dedup import (
    MAX_BLOOM_FILTER_BYTES,
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_docs,
    generate_text,
)
from tests.support import to_multiset


def brute_force_dedup(docs):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        docs, key=lambda d: (-len(d[1] or ""), d[0] is None, d[0] or 0)
    ):
        groups[
            hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        ].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, digest)
        for digest, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(
    "filter_bytes", [MAX_BLOOM_FILTER_BYTES, 1], ids=["roomy", "saturated"]
)
def test_keeps_one_row_per_duplicate_group(filter_bytes):
    long_text = generate_text(1, 200_000)
    docs = [
        *make_edge_case_docs(),
        (None, "one"),
        (None, "nameless"),
        (90, "twice"),
        (90, "twice"),
    ]
    docs += [
        (91, long_text),
        (92, f"{long_text} "),
        *((n, f"text {n % 1900}") for n in range(100, 2100)),
    ]
    expected = brute_force_dedup(docs)
    assert to_multiset(
        exact_duplicate_groups(documents(docs), filter_bytes)
    ) == to_multiset(expected)
    deduped_df = drop_exact_duplicates(documents(docs), filter_bytes)
    assert to_multiset(deduped_df, "doc_id") == to_multiset(
        row[:1] for row in expected if row[3]
    )
    assert_extra_columns_preserved(deduped_df)


def test_prefilter_excludes_most_unique_rows_from_shuffle(spark):
    digests_df = spark.range(40_000).select(
        F.sha2((F.col("id") % 39_000).cast("string"), 256).alias("digest")
    )
    assert (
        2000
        <= digests_df.filter(
            exact_dedup._build_duplicate_prefilter(digests_df, MAX_BLOOM_FILTER_BYTES)
        ).count()
        < 2400
    )


def test_empty_input_returns_no_rows():
    assert (
        exact_duplicate_groups(documents([])).collect()
        == drop_exact_duplicates(documents([])).collect()
        == []
    )
