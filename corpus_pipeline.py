"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full output
of the previous one, and all but the last preserve their input columns, regardless of name. Every
stage processes untruncated text, accepts nulls in any column, and returns empty output for empty input.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from residua import build_session
from residua.llm import mixing
from residua.llm.frames import configure_arrow_batch_size, unique_column_name
from residua.llm.packing import assemble_sequences, pack_pieces
from residua.llm.pii import fit_pii_model, redact
from residua.llm.pii_examples import generate_example_texts
from residua.llm.quality_model import with_quality_score
from residua.llm.queries import (
    MIN_QUALITY_SCORE,
    SEQUENCE_LENGTH,
    tokenize_with_checksums,
    fit_quality_model_with_holdout,
)
from residua.llm.simhash import drop_near_duplicates
from residua.plans.inputs import table
from residua.scratch import materialize, scratch_scope


def _update_char_counts(docs: DataFrame, is_changed: Column) -> DataFrame:
    """Recompute ``n_chars`` for the changed rows, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", when(is_changed, n_chars).otherwise(col("n_chars"))
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Null text is scored as empty, and duplicates score the same."""
    configure_arrow_batch_size(spark)
    score_col = unique_column_name(docs, "score")
    scored = with_quality_score(
        docs, fit_quality_model_with_holdout(docs, sf_dir), score_col
    )
    return scored.filter(col(score_col) >= MIN_QUALITY_SCORE).drop(score_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the lowest id per cluster. Texts without words form one cluster."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``. No rows are dropped, and null text stays null."""
    configure_arrow_batch_size(spark)
    return _update_char_counts(
        redact(docs, fit_pii_model(generate_example_texts(spark))),
        col("text").isNotNull(),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2 and 3. Rows appear up to three times; rows without words are dropped.

    If a source's quota is reached mid-document, only that row is truncated, regardless of the document's length.
    """
    sizes = mixing.compute_document_sizes(docs)
    schedule_col = unique_column_name(docs, "turn")
    targets = mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    mixed = mixing.mix_documents(
        docs, sizes, mixing.build_fair_schedule(sizes, targets), schedule_col
    )
    return _update_char_counts(mixed, col(schedule_col).cut_after.isNotNull()).drop(
        schedule_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack the token ids into sequences. Null text yields only the end-of-text token.

    Repeated copies of a document are numbered by ``epoch`` and packed separately.
    """
    configure_arrow_batch_size(spark)
    packed = pack_pieces(tokenize_with_checksums(docs), SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to the shared scratch directory."""
    docs = spark.read.parquet(table(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the padded sequences")
    args = parser.parse_args()
    with scratch_scope():
        packed = run(build_session(), args.data_dir)
        assemble_sequences(packed, SEQUENCE_LENGTH).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
