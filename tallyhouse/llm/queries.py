"""Queries that run each operator with production settings on the full tables in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.collocations import mine_collocations
from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.decontamination import with_contamination
from tallyhouse.llm.exact_dedup import exact_duplicate_groups
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.jaccard_join import near_duplicate_groups
from tallyhouse.llm.learning import in_fold
from tallyhouse.llm.lexical_search import build_index, search
from tallyhouse.llm.mixing import MixConfig, plan_mix
from tallyhouse.llm.quality import QualityRanker, fit_ranker, score_quality
from tallyhouse.llm.secret_scan import LITERAL_KIND, SECRET_PATTERNS, scan_secrets
from tallyhouse.llm.substring_dedup import dedup_substrings
from tallyhouse.llm.suffix_dedup import dedup_by_suffix_array
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity

TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
# (number of folds, index of the fold held out from training)
QUALITY_HOLDOUT_FOLD = (5, 0)
TOXICITY_HOLDOUT_FOLD = (3, 1)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping first occurrences, and return per-document stats."""
    deduped = dedup_substrings(
        read_corpus_table(spark, folder, "documents"), min_words=20
    )
    normalized_text = F.trim(
        F.regexp_replace("kept", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity on five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, folder, "documents"))


def quality_ranker(spark: SparkSession, folder: str) -> QualityRanker:
    """Fit the quality ranker on the corpus labels, excluding the holdout fold."""
    train_labels = read_corpus_table(spark, folder, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT_FOLD)
    )
    return fit_ranker(read_corpus_table(spark, folder, "documents"), train_labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag.

    The rejection rate roughly matches the fraction of training documents labelled bad.
    """
    docs = read_corpus_table(spark, folder, "documents")
    ranker = quality_ranker(spark, folder)
    scored = score_quality(
        docs, ranker, ranker.bad_share, QUALITY_THRESHOLD, columns=["doc_id"]
    )
    return _verdicts(scored, in_fold(*QUALITY_HOLDOUT_FOLD), QUALITY_THRESHOLD)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, folder, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with benchmark passages and list the matching items."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, items).select(
        "doc_id", "contaminated", "item_ids", "fewest_edits"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and identify the document to keep."""
    return exact_duplicate_groups(read_corpus_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_corpus_table(spark, folder, "documents"), TRAINING_MIX)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    deduped = dedup_by_suffix_array(
        read_corpus_table(spark, folder, "documents"), min_bytes=100
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    held_out = in_fold(*TOXICITY_HOLDOUT_FOLD)
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return _verdicts(scored, held_out, TOXICITY_THRESHOLD)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans and the match count for each fixed pattern.

    A span covers the pattern's full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_match_span(secret: Column) -> Column:
        rank = F.array_position(
            F.lit([*SECRET_PATTERNS, LITERAL_KIND]), secret["kind"]
        ).alias("rank")
        other_fields = (secret[name].alias(name) for name in ("stop", "kind"))
        return F.struct(secret["match_start"].alias("start"), rank, *other_fields)

    def format_spans(secrets: Column) -> Column:
        matches = F.sort_array(F.transform(secrets, to_match_span))
        spans = F.transform(
            matches, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents by lexical search score for each benchmark item."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return search(build_index(docs), items, top=10)


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2,000 most strongly associated bigrams and trigrams for each language."""
    return mine_collocations(read_corpus_table(spark, folder, "documents"), top=2000)


def _verdicts(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
