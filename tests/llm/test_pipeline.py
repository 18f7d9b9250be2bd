"""Tests for the corpus pipeline and the reports that have a SQL equivalent."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.registry import equivalent_sql
from tallyhouse.sources.scratch import materialize, shared_folder
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_matches_sql, to_multiset, fetch_duckdb_rows


@pytest.mark.parametrize(
    "query", [queries.repeated_words, queries.near_duplicates, queries.exact_copies]
)
def test_report_matches_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), equivalent_sql(query), sample)


def test_mix_drops_low_quality_duplicate_and_contaminated_docs_and_keeps_most_others(
    spark, sample
):
    mixed = corpus_pipeline.run(spark, sample)
    ids = {row.doc_id for row in mixed.select("doc_id").collect()}
    excluded_rows = fetch_duckdb_rows(
        "SELECT doc_id FROM labels WHERE quality = 0 UNION "
        "SELECT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)",
        sample,
    )
    doc_to_group = {
        row[0]: row[2]
        for row in fetch_duckdb_rows(equivalent_sql(queries.near_duplicates), sample)
    }
    assert not ids & {doc_id for (doc_id,) in excluded_rows}
    assert (
        len({doc_to_group[doc_id] for doc_id in ids})
        == len(ids)
        > 0.6 * len(doc_to_group)
    )
    assert max(to_multiset(mixed, "doc_id", "epoch").values()) == 1
    assert mixed.columns == [
        *read_corpus_table(spark, sample, "documents").columns,
        "epoch",
        "n_words",
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, sample, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(
        [
            *make_edge_case_docs(),
            *make_edge_case_docs()[:2],
            (None, "nameless"),
            (99, generate_text(9, 200_000)),
        ]
    )
    docs = docs.withColumn("source", F.when(F.col("doc_id") > 9, "web"))
    result = materialize(stage(spark, docs, sample))
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert name == "mixing" or (
        result.columns == docs.columns and to_multiset(result) <= to_multiset(docs)
    )
    assert_extra_columns_preserved(result)
    assert stage(spark, docs.limit(0), sample).collect() == []


def test_only_latest_stage_output_stays_on_disk(spark, sample, monkeypatch):
    def list_materialized_tables():
        return set(Path(shared_folder(spark)).rglob("_SUCCESS"))

    def spy_stage(spark, docs, folder):
        table_counts.append(len(list_materialized_tables() - initial_tables))
        return materialize(docs)

    initial_tables = list_materialized_tables()
    table_counts = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, spy_stage) for name in "abcd"]
    )
    result = corpus_pipeline.run(spark, sample)
    assert (
        table_counts == [0, 1, 1, 1]
        and len(list_materialized_tables() - initial_tables) == 1
    )
    assert to_multiset(result) == to_multiset(
        read_corpus_table(spark, sample, "documents")
    )
