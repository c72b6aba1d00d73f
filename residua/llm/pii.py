"""Detect and redact personally identifiable information (PII) with boosted trees over candidate spans.

Well-formed addresses, card numbers and international phone numbers are always reported. For everything
else, candidate generators produce overlapping spans, a tree ensemble scores each on its format and
context, and a threshold per PII kind, calibrated on held-out texts, determines which are accepted.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, least, lit, xxhash64

from residua.llm.boosting import Forest, to_feature_matrix, fit_on_sample
from residua.llm.frames import bounded_sample
from residua.llm.pii_candidates import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    find_certain_spans,
    extract_span_features,
)
from residua.llm.texts import text_udf
from residua.scratch import materialize

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, is_certain: boolean>>"
)
_SPAN_FIELDS = [
    ("kind", pa.string()),
    ("start", pa.int64()),
    ("end", pa.int64()),
    ("is_certain", pa.bool_()),
]
_SCORE_STEPS = 100
_CALIBRATION_FOLDS = 4
_FOREST_PARAMS = {"n_trees": 90, "depth": 6, "row_share": 0.3}


@dataclass(frozen=True)
class PiiModel:
    """A tree ensemble trained on ``extract_span_features`` output, with a score threshold per PII kind."""

    forest: Forest
    thresholds: dict[str, float]

    def find(self, texts: list[str]) -> list[dict[Span, bool]]:
        """Return a ``{span: is_certain}`` mapping for each text, ordered by start offset and kind."""
        candidates = [find_candidate_spans(text) for text in texts]
        features = [
            extract_span_features(text, span)
            for text, spans in zip(texts, candidates)
            for span in spans
        ]
        scores = iter(self.forest.probabilities(np.array(features, np.float32)))
        return [
            self._select(text, dict(zip(spans, scores)))
            for text, spans in zip(texts, candidates)
        ]

    def _select(self, text: str, scores: dict[Span, float]) -> dict[Span, bool]:
        """Add accepted candidates to the rule-based matches, longest first, skipping any already fully covered."""
        selected = dict.fromkeys(find_certain_spans(text), True)
        accepted = [
            span
            for span, score in scores.items()
            if score >= self.thresholds[span.kind]
        ]
        coverage_mask = bytearray(len(text))
        for span in [
            *selected,
            *sorted(accepted, key=lambda span: (span.start - span.end, -scores[span])),
        ]:
            if not all(coverage_mask[span.start : span.end]):
                coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                selected.setdefault(span, False)
        return dict(
            sorted(
                selected.items(),
                key=lambda item: (
                    item[0].start,
                    PII_KINDS.index(item[0].kind),
                    item[0].end,
                ),
            )
        )


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label candidates by exact match with an annotated span. Skip ambiguous ones that could help cover such a span."""
    fields = {
        "draw": pa.int64(),
        "kind": pa.string(),
        "features": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    for batch in batches:
        rows = []
        for text, spans, text_hash in zip(*batch.to_pydict().values()):
            gold_spans = {
                Span(span["kind"], span["start"], span["end"]) for span in spans or ()
            }
            candidates = find_candidate_spans(text or "")
            missed_spans = gold_spans.difference(candidates)
            for span in candidates:
                is_contained = any(
                    gold.start <= span.start and span.end <= gold.end
                    for gold in gold_spans
                )
                overlaps_missed = any(
                    span.start < gold.end and gold.start < span.end
                    for gold in missed_spans
                )
                if span in gold_spans or not (is_contained or overlaps_missed):
                    features = np.array(extract_span_features(text, span), np.float32)
                    rows.append(
                        dict(
                            zip(
                                fields,
                                (
                                    text_hash,
                                    span.kind,
                                    features,
                                    int(span in gold_spans),
                                ),
                            )
                        )
                    )
        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def _calibrate(
    held_out: DataFrame, forest: Forest, precision: float
) -> dict[str, float]:
    """Pick each kind's threshold to minimize errors while meeting ``precision``, taking the middle one on ties."""
    score_udf = arrow_udf(
        lambda features: pa.array(forest.probabilities(to_feature_matrix(features))),
        "double",
    )
    score_bin = least(
        floor(score_udf("features") * _SCORE_STEPS), lit(_SCORE_STEPS - 1)
    )
    histograms = defaultdict(lambda: np.zeros((2, _SCORE_STEPS)))
    bin_counts = (
        held_out.select("kind", "label", score_bin.alias("step"))
        .groupBy("kind", "label", "step")
        .count()
    )
    for kind, label, bin_index, count in bin_counts.collect():
        histograms[kind][label, bin_index] = count

    thresholds = dict.fromkeys(PII_KINDS, np.inf)
    for kind, histogram in histograms.items():
        false_pos, true_pos = histogram[:, ::-1].cumsum(axis=1)[:, ::-1]
        gain = np.where(
            true_pos >= precision * (true_pos + false_pos), true_pos - false_pos, 0
        )
        if gain.max() > 0:
            best_bins = np.flatnonzero(gain == gain.max())
            thresholds[kind] = best_bins[len(best_bins) // 2] / _SCORE_STEPS
    return thresholds


def fit_pii_model(
    annotated: DataFrame, precision: float = 0.97, max_training_rows: int = 50_000
) -> PiiModel:
    """Train a PII model on rows of ``text`` and ``spans`` (kind, start, end), e.g. from ``generate_example_texts``.

    The ensemble is trained on at most ``max_training_rows`` candidates from three quarters of the texts.
    Thresholds are calibrated on all candidates from the held-out quarter. Candidates of a kind that does not
    reach ``precision`` there are always rejected, so a model fitted on empty input reports only rule-based matches.
    """
    candidates = annotated.select("text", "spans", xxhash64("text"))
    schema = "draw bigint, kind string, features array<float>, label int"
    candidates = materialize(candidates.mapInArrow(_label_candidates, schema))
    is_held_out = col("draw") % _CALIBRATION_FOLDS == 0
    training_sample = bounded_sample(
        candidates.filter(~is_held_out), ["draw", "features"], max_training_rows
    )
    forest = fit_on_sample(training_sample, **_FOREST_PARAMS)
    return PiiModel(
        forest, _calibrate(candidates.filter(is_held_out), forest, precision)
    )


def with_pii_spans(
    docs: DataFrame, model: PiiModel, output_col: str = "spans"
) -> DataFrame:
    """Add or replace ``output_col`` with the PII spans (``kind``, ``start``, ``end``, ``is_certain``) in ``text``.

    Offsets are in code points, and ``end`` is exclusive. Spans may overlap; those with the same start follow
    the order of ``PII_KINDS``. Null or empty texts have no spans, and long texts are not truncated. Rows are
    processed independently, without a shuffle. All rows and other columns are preserved, and empty input
    produces an empty DataFrame.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        detections = model.find(texts.fill_null("").to_pylist())
        rows = [
            [(*span, is_certain) for span, is_certain in spans.items()]
            for spans in detections
        ]
        return pa.array(rows, pa.list_(pa.struct(_SPAN_FIELDS)))

    return docs.withColumn(output_col, text_udf(find_spans, _SPANS_SCHEMA)("text"))


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace the spans that ``with_pii_spans`` detects in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null. All other text,
    columns and rows, including duplicates, are preserved. Empty input produces an empty DataFrame.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        detections = model.find(texts.fill_null("").to_pylist())
        redacted = [
            text and _redact_text(text, list(spans))
            for text, spans in zip(texts.to_pylist(), detections)
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", text_udf(redact_batch, "string")("text"))
