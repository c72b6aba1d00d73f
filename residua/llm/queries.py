"""Queries that run each corpus operator with production settings on a full ``NAME.parquet`` table in a data directory.

For operators that return text or token ids, the query reports their sizes and digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    transform,
)

from residua.llm import mixing, quality_rules
from residua.llm.boosting import Forest
from residua.llm.collocations import score_phrases, top_collocations
from residua.llm.filter_audit import (
    Filters,
    audit_filter_orders,
    compute_failure_masks,
    count_by_mask,
)
from residua.llm.language_id import fit_language_identifier, with_language
from residua.llm.main_text import fit_extractor, with_main_text
from residua.llm.packing import pack_pieces
from residua.llm.page_examples import generate_example_pages
from residua.llm.phrase_counts import count_phrases
from residua.llm.pii import fit_pii_model, with_pii_spans
from residua.llm.pii_examples import generate_example_texts
from residua.llm.quality_model import fit_quality_model, with_quality_score
from residua.llm.search import quantize, top_inner_products
from residua.llm.simhash import find_near_duplicate_groups
from residua.llm.substrings import remove_repeated_passages
from residua.llm.texts import split_words
from residua.llm.tokens import tokenize_and_chunk
from residua.plans.inputs import table
from residua.sources.readers import repartition_small_input

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
MIN_QUALITY_SCORE = 0.3
QUERY_ID_STEP = 100
# Holdout fold for each classifier, as (fold index, number of folds).
QUALITY_FOLD = 0, 5
LANGUAGE_FOLD = 2, 4


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        spark.read.parquet(table(data_dir, "documents")), ["doc_id"]
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fit_quality_model_with_holdout(docs: DataFrame, data_dir: str) -> Forest:
    """Fit the quality classifier on the ``docs`` that have labels in ``data_dir``, excluding the 20% holdout fold."""
    labels = docs.sparkSession.read.parquet(table(data_dir, "labels"))
    return fit_quality_model(docs, labels.filter(~_is_in_fold(*QUALITY_FOLD)))


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into chunks and checksum each chunk's ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_LENGTH)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_pieces(
        tokenize_with_checksums(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_LENGTH,
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding id, excluding self-matches."""
    vectors = spark.read.parquet(table(data_dir, "embeddings")).select(
        "vec_id", quantize("embedding").alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_inner_products(queries, vectors, k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = _read_documents(spark, data_dir)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored = with_quality_score(docs, fit_quality_model_with_holdout(docs, data_dir))
    return scored.select(
        "doc_id",
        _is_in_fold(*QUALITY_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix whose source weights cycle through 1, 2 and 3."""
    sizes = mixing.compute_document_sizes(_read_documents(spark, data_dir))
    targets = mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    return mixing.build_mix_report(
        sizes, targets, mixing.build_fair_schedule(sizes, targets)
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word windows and return each document's word counts and a digest of its remaining text."""
    text_digest = sha2(array_join(split_words("text"), " "), 256)
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``is_certain``."""
    annotated = with_pii_spans(
        _read_documents(spark, data_dir), fit_pii_model(generate_example_texts(spark))
    )
    certain_spans = F.filter("spans", lambda span: span.is_certain)

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    counts = map(count_spans, ("email", "ip", "card", "phone"))
    digest = sha2(format_spans(certain_spans), 256)
    return annotated.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = _read_documents(spark, data_dir)
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality_rules.with_verdict(
        docs, quality_rules.profile_rules(docs, report=metrics).cascade(), metrics
    )
    base_failed = quality_rules.TOO_SHORT.rejects(
        col
    ) | quality_rules.REPETITIVE.rejects(col)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_small_input(
        spark.read.parquet(table(data_dir, "pages")), ["page_id"]
    )
    extracted = with_main_text(pages, fit_extractor(generate_example_pages(spark)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, whether the prediction is accepted, and its holdout flag."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", _is_in_fold(*LANGUAGE_FOLD)
    )
    predictions = with_language(
        docs, fit_language_identifier(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "language")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    counts = count_phrases(_read_documents(spark, data_dir), min_count=30, max_words=4)
    return top_collocations(score_phrases(counts, fragment_percent=80), per_lang=2000)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed per source, in total and by label, for all 120 orderings of five filters.

    The filters reject text that is short (A), repetitive (B), uppercase-heavy (C), has a symbol (D) or is a duplicate (E).
    """
    text = col("text")
    n_words = size(split_words("text")).cast("bigint")
    failure_conditions = {
        "A": n_words < 50,
        "B": 100 * size(array_distinct(split_words("text"))).cast("bigint")
        < 65 * n_words,
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("bigint")
        > 5 * length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
    }
    filters = Filters(failure_conditions, copies="E")
    labels = spark.read.parquet(table(data_dir, "labels"))
    masks = compute_failure_masks(
        _read_documents(spark, data_dir), filters, part="source"
    )
    mask_counts = count_by_mask(
        masks, labels, good_lost=col("quality") == 1, toxic_lost=col("toxic") == 1
    )
    return audit_filter_orders(mask_counts, filters)
