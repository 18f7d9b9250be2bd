"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

    spark-submit --py-files tallyhouse.zip corpus_pipeline.py corpus/ mix/

The corpus folder contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each
stage consumes the full output of the previous one, and all but the last preserve the input schema.

Every stage processes texts of any length without truncation, passes extra columns through
regardless of their names, and returns an empty DataFrame for empty input.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import TRAINING_MIX, quality_ranker
from tallyhouse.session import start_session
from tallyhouse.sources.filesystem import scoped_folder
from tallyhouse.sources.scratch import scratch_folder, scratch_scope, shared_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words, then the lowest-quality fraction of the rest.

    The fraction matches the share labeled as bad. Null text counts as having no words. Rows with
    identical text are kept or dropped together, regardless of their ids.
    """
    ranker = quality_ranker(spark, sf_dir)
    return drop_low_quality(docs, ranker, ranker.bad_share)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and treating null text as empty.

    Keeps the row with the longest text, breaking ties by smallest id. Fully identical rows are
    also reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Each row is checked independently on its text, including duplicate rows and rows with a null
    id. Rows with null text are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its share of the training mix, with one row per document per epoch.

    A null source is treated as its own source, and documents with no words are excluded. Adds the
    ``epoch`` and ``n_words`` columns, overwriting any existing columns with those names.
    """
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to the shared folder.

    A stage's scratch data is deleted once its output is materialized. That output is in turn
    deleted once the next stage's output is materialized.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in filter_stages:
            with cleanup_stack.pop_all(), scratch_scope(spark):
                folder = cleanup_stack.enter_context(
                    scoped_folder(spark, shared_folder(spark), name)
                )
                docs = _materialize(stage(spark, docs, sf_dir), folder)
        folder = scratch_folder(spark, "mix")
        with scratch_scope(spark):
            return _materialize(final_stage(spark, docs, sf_dir), folder)


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(start_session(), arguments.corpus).write.parquet(arguments.output)
