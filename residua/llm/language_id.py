"""Language identification by selecting the character model with the lowest per-character cross-entropy.

The confidence score is the predicted language's softmax probability over all languages plus an "unknown"
class, whose cross-entropy is the upper limit of the normal range for that language and text length.
This threshold and the softmax sharpness (inverse temperature) are calibrated on held-out texts, so the
score is low for both ambiguous and out-of-distribution texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    percentile_approx,
    shiftright,
    xxhash64,
)

from residua.functions.values import typed_literal
from residua.llm.boosting import to_feature_lists
from residua.llm.character_models import CharacterModels, count_ngrams, estimate_models
from residua.llm.frames import with_struct_fields
from residua.llm.texts import text_udf
from residua.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_CALIBRATION_FOLDS = 8
_SHARPNESS_STEPS = tuple(0.7**step for step in range(12))
# Text length at which topic and sampling noise contribute about equally to the variance of the cross-entropy.
_NOISY_CHARS = 400
# Minimum tolerance above the median, in nats per character, however small the calibration set is.
_MIN_TOLERANCE = 0.25


def _cross_entropy_scale(n_chars: np.ndarray | Column) -> np.ndarray | Column:
    """Return the standard deviation of the cross-entropy at this text length, relative to very long texts."""
    return (1 + _NOISY_CHARS / n_chars) ** 0.5


@dataclass(frozen=True)
class Calibration:
    """Calibration parameters estimated from held-out texts.

    Attributes:
        typical: Median cross-entropy per language. Languages without an entry never reject a text as an outlier.
        tolerance: How far the cross-entropy of a long text may exceed the median.
        sharpness: The inverse softmax temperature with the lowest loss, applied to log-likelihood differences.
    """

    typical: dict[str, float]
    tolerance: float
    sharpness: float


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models and their calibration."""

    models: CharacterModels
    calibration: Calibration

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its score for each text, breaking ties by code point order."""
        languages = self.models.languages
        calibration = self.calibration
        if not languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        entropies, lengths = self.models.cross_entropies(texts)
        best_indices = entropies.argmin(axis=1)
        n_chars = np.maximum(lengths, 1)
        medians = np.array(
            [calibration.typical.get(language, np.inf) for language in languages]
        )
        class_entropies = np.c_[
            entropies,
            medians[best_indices]
            + calibration.tolerance * _cross_entropy_scale(n_chars),
        ]
        log_odds = (
            calibration.sharpness
            * n_chars[:, None]
            * (entropies.min(axis=1, keepdims=True) - class_entropies)
        )
        scores = np.exp(-np.logaddexp.reduce(log_odds, axis=1))
        return np.where(
            lengths > 0, np.array(languages, object)[best_indices], UNDETERMINED
        ), scores * (lengths > 0)


def _calibrate(
    holdout: DataFrame, models: CharacterModels, false_rejection_rate: float
) -> Calibration:
    """Calibrate on all rows of ``text`` and ``lang``. Only a few aggregates per language are collected."""

    def compute_entropies(texts: pa.Array) -> pa.Array:
        entropies, lengths = models.cross_entropies(texts)
        return pa.StructArray.from_arrays(
            [to_feature_lists(entropies), lengths], ["entropies", "n_chars"]
        )

    metrics = text_udf(
        compute_entropies, "struct<entropies: array<float>, n_chars: bigint>"
    )("text")
    label_position = array_position(
        typed_literal(models.languages, "array<string>"), col("lang")
    ).cast("int")
    scored = (
        with_struct_fields(holdout, metrics)
        .drop("text")
        .withColumn("own", get("entropies", label_position - 1))
    )
    scored = materialize(scored.filter((col("n_chars") > 0) & col("own").isNotNull()))
    label_entropy = col("own")
    n_chars = col("n_chars")
    medians = dict(
        scored.groupBy("lang").agg(percentile_approx(label_entropy, 0.5)).collect()
    )

    def compute_brier_loss(sharpness: float) -> Column:
        """Return the Brier score of the top prediction, which is robust to a few mislabeled rows."""
        min_entropy = array_min("entropies")
        normalizer = aggregate(
            "entropies",
            lit(0.0),
            lambda acc, h: acc + exp(sharpness * n_chars * (min_entropy - h)),
        )
        return coalesce(
            F.round(
                F.sum(
                    (1 / normalizer - (label_entropy == min_entropy).cast("int")) ** 2
                ),
                9,
            ),
            lit(0.0),
        )

    deviation = (
        label_entropy - typed_literal(medians, "map<string, double>")[col("lang")]
    ) / _cross_entropy_scale(n_chars)
    tolerance = greatest(
        percentile_approx(deviation, 1 - false_rejection_rate), lit(_MIN_TOLERANCE)
    )
    tolerance, losses = scored.agg(
        tolerance, array(*map(compute_brier_loss, _SHARPNESS_STEPS))
    ).first()
    return Calibration(medians, tolerance, _SHARPNESS_STEPS[np.argmin(losses)])


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.002,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a ``lang`` label, for up to ``MAX_LANGUAGES`` languages.

    The models hold at most ``max_ngrams`` n-grams of up to ``order`` characters, split equally across languages.
    One eighth of the texts, including their duplicates, is held out for calibration, which treats about
    ``false_rejection_rate`` of them as outliers for their language. The final models also train on the holdout set.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows each count. Without any
    training data, the identifier always predicts ``und``.
    """
    labeled = docs.select(col("lang").cast("string"), "text").dropna(subset="lang")
    languages = sorted(
        language
        for (language,) in labeled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    language_array = typed_literal(languages, "array<string>")
    is_holdout = xxhash64("text") % _CALIBRATION_FOLDS == 0
    group = 2 * (array_position(language_array, col("lang")) - 1) + is_holdout.cast(
        "int"
    )
    counts = materialize(count_ngrams(labeled.withColumn("group", group), order))

    def fit_models(ngram_counts: DataFrame) -> CharacterModels:
        by_language = ngram_counts.groupBy(
            get(language_array, shiftright("group", 1)).alias("lang"), "gram"
        )
        ngrams_per_language = max_ngrams // max(len(languages), 1)
        return estimate_models(
            by_language.agg(F.sum("count").alias("count")), order, ngrams_per_language
        )

    calibration_models = fit_models(counts.filter(col("group") % 2 == 0))
    return LanguageIdentifier(
        fit_models(counts),
        _calibrate(
            labeled.filter(is_holdout), calibration_models, false_rejection_rate
        ),
    )


def with_language(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred`` (the most likely language of ``text``), its ``score`` from 0 to 1, and ``language``.

    ``language`` is the prediction if its score is at least ``min_score``, and ``und`` otherwise. A text that is
    null or has no letters gets ``und`` in both columns and a score of 0. Rows are scored independently, without
    truncation or a shuffle. Existing columns with the output names are replaced, and all rows and other columns
    are preserved. Empty input produces empty output.
    """

    def identify(texts: pa.Array) -> pa.Array:
        languages, scores = identifier.identify(texts)
        accepted = pa.array(
            np.where(scores >= min_score, languages, UNDETERMINED), pa.string()
        )
        columns = [pa.array(languages, pa.string()), scores, accepted]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "language"])

    return with_struct_fields(
        docs,
        text_udf(
            identify, "struct<lang_pred: string, score: double, language: string>"
        )("text"),
    )
