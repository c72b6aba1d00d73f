"""Text quality classifier using gradient-boosted trees on document-level statistics.

The features use no word lists, so one model supports all languages with space-delimited words.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from residua.llm.boosting import Forest, to_feature_lists, fit_on_sample
from residua.llm.frames import bounded_sample
from residua.llm.texts import Words, byte_lengths, text_udf
from residua.scratch import materialize

# Each class yields one feature: the fraction of a text's UTF-8 bytes in that class.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n\r",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~+=_\\",
    "markup": b"|<>{}[]/",
    "non_ascii": bytes(range(128, 256)),
}


def _byte_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    membership = np.array(
        [[byte in members for members in BYTE_CLASSES.values()] for byte in range(256)],
        float,
    )
    histograms = np.zeros((len(texts), 256))
    for histogram, text in zip(histograms, texts):
        histogram[:] = np.bincount(
            np.frombuffer(text.as_buffer(), np.uint8), minlength=256
        )
    return dict(
        zip(
            BYTE_CLASSES,
            (histograms @ membership).T / np.maximum(byte_lengths(texts), 1),
        )
    )


def _repetition_ratios(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of items that repeat an earlier one, and its top item's relative frequency."""
    keys = np.sort(text_indices << 40 | codes & (2**40 - 1))
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    group_text_indices = keys[starts] >> 40
    counts = np.diff(starts, append=len(keys))
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, group_text_indices, counts)
    n_items = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
    return (
        np.bincount(group_text_indices, counts - 1, n_texts) / n_items,
        max_counts / n_items,
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.split(texts)
    codes = _dictionary_encode(words.values)
    lengths = byte_lengths(words.values)

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    has_next = words.places()[1] > 1
    next_codes = np.roll(codes, -1)
    dup_word_ratio, top_word_ratio = _repetition_ratios(words.owner, codes, len(texts))
    bigrams = codes * (codes.max(initial=0) + 1) + next_codes
    dup_bigram_ratio, top_bigram_ratio = _repetition_ratios(
        words.owner[has_next], bigrams[has_next], len(texts)
    )
    return {
        "log_words": np.log1p(words.counts),
        "word_length": mean(lengths),
        "word_length_variance": mean(lengths**2) - mean(lengths) ** 2,
        "single_byte_words": mean(lengths == 1),
        "short_words": mean(lengths <= 3),
        "long_words": mean(lengths >= 20),
        "doubled_words": mean(has_next & (codes == next_codes)),
        "repeated_words": dup_word_ratio,
        "top_word": top_word_ratio,
        "repeated_pairs": dup_bigram_ratio,
        "top_pair": top_bigram_ratio,
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_blank = byte_lengths(lines) > 0
    lines = lines.filter(is_non_blank)
    text_indices = pc.list_parent_indices(line_lists).to_numpy()[is_non_blank]
    n_lines = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
    ends_sentence = byte_lengths(pc.ascii_rtrim(lines, '.?!"')) < byte_lengths(lines)
    return {
        "log_line_length": np.log1p(byte_lengths(texts) / n_lines),
        "finished_lines": np.bincount(text_indices, ends_sentence, len(texts))
        / n_lines,
        "repeated_lines": _repetition_ratios(
            text_indices, _dictionary_encode(lines), len(texts)
        )[0],
    }


def document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute byte, word and line statistics for each text, keyed by name. Null text is treated as empty."""
    texts = texts.fill_null("")
    return _byte_class_ratios(texts) | _word_statistics(texts) | _line_statistics(texts)


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values()))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 30_000
) -> Forest:
    """Train on ``labels`` (doc_id, quality) using the ``text`` of at most ``max_training_rows`` documents.

    Labels other than 0 and 1, null IDs and IDs with no matching document are ignored. Labels are
    deduplicated by ID, keeping the lowest. If there are no valid labels, the model always predicts 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(bounded_sample(valid_labels, ["doc_id"], max_training_rows)), "doc_id"
    )
    features_udf = text_udf(
        lambda texts: to_feature_lists(_extract_features(texts)), "array<float>"
    )
    grouped_examples = labelled_docs.withColumn(
        "features", features_udf("text")
    ).groupBy("doc_id", "label")
    # Subsample features per tree so the model learns every signal of low quality, not just the first that fits.
    hyperparams = {
        "n_trees": 100,
        "learning_rate": 0.15,
        "feature_share": 0.2,
        "ridge": 0.1,
    }
    return fit_on_sample(
        grouped_examples.agg(F.min("features").alias("features")), **hyperparams
    )


def with_quality_score(
    docs: DataFrame, model: Forest, name: str = "score"
) -> DataFrame:
    """Add or replace column ``name`` with the probability that the full ``text`` is high quality.

    The score depends only on the text, so duplicates get the same score. Null text is treated as empty.
    All rows and other columns are preserved, and empty input gives empty output. Requires no shuffle.
    """
    score_udf = text_udf(
        lambda texts: pa.array(model.probabilities(_extract_features(texts))), "double"
    )
    return docs.withColumn(name, score_udf("text"))
