"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from residua.llm.frames import configure_arrow_batch_size
from residua.llm.pii_candidates import find_certain_spans
from residua.scratch import materialize
from tests.llm.support import read_table_rows, with_clashing_columns


def stage_results(spark, docs, data_dir):
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_each_stage_produces_expected_output(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    filtered, deduped, redacted, mixed, packed = stage_results(spark, docs, sample_dir)
    filtered_ids = {row.doc_id for row in filtered}
    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in filtered_ids) == quality for doc_id, quality in labels
    ) > 0.98 * len(labels)
    assert set(deduped) < set(filtered) and len({row.text for row in deduped}) == len(
        deduped
    ) > 0.8 * len(filtered)
    assert sorted(row.doc_id for row in redacted) == sorted(
        row.doc_id for row in deduped
    )
    assert any(find_certain_spans(row.text) for row in deduped) and not any(
        find_certain_spans(row.text) for row in redacted
    )
    assert all(row.n_chars == len(row.text) for row in redacted)
    truncated = set(mixed) - set(redacted)
    full_texts = {row.doc_id: row.text for row in redacted}
    assert (
        set(mixed) - truncated < set(redacted)
        and 1 < max(Counter(row.doc_id for row in mixed).values()) <= 3
    )
    assert len({row.source for row in truncated}) == len(truncated) and all(
        row.n_chars == len(row.text) for row in mixed
    )
    assert all(
        full_texts[row.doc_id].removeprefix(row.text)[0].isspace() for row in truncated
    )
    assert Counter(piece.doc_id for piece in packed if piece.start == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(packed)


def test_repeated_documents_get_distinct_epochs_and_rarely_share_a_sequence(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = materialize(corpus_pipeline.mix_sources(spark, docs, data_dir))
    pieces = (
        corpus_pipeline.pack_sequences(spark, mixed, data_dir).drop("ids").collect()
    )
    assert len({(piece.doc_id, piece.epoch, piece.start) for piece in pieces}) == len(
        pieces
    )
    lengths = Counter()
    for piece in pieces:
        lengths[piece.doc_id, piece.epoch, piece.doc_tokens] += piece.length
    assert all(doc_tokens == length for (*_, doc_tokens), length in lengths.items())

    n_repeated, n_same_sequence = (
        sum(
            count
            for count in Counter(
                tuple(piece[name] for name in key) for piece in pieces
            ).values()
            if count > 1
        )
        for key in (["doc_id", "start"], ["doc_id", "start", "sequence_id"])
    )
    assert n_repeated > 1000 and n_same_sequence < 0.01 * n_repeated
    assert lengths.total() > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})


def test_each_stage_handles_edge_case_rows(spark, odd_docs, tmp_path):
    spark.range(30).selectExpr("id doc_id", "1 quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = with_clashing_columns(odd_docs)
    *doc_results, packed = [
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    ]
    for result in doc_results:
        assert result.dtypes == docs.dtypes
        assert {
            value for row in result.collect() for value in row[len(odd_docs.columns) :]
        } == {"extra"}
    assert packed.filter("start = 0").count() == docs.count()


def test_empty_table(spark, odd_docs, sample_dir):
    assert stage_results(spark, odd_docs.limit(0), sample_dir) == [[]] * 5


def test_arrow_batch_size_respects_session_override(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == "4m"
    session.conf.set(config_key, "9m")
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == "9m"
