"""Utilities for splitting text into words, as Spark expressions or as Arrow arrays within a task.

Words are delimited by ASCII whitespace. A null text has no words.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, arrow_udf, coalesce, lit, replace

# Bytes of text a task processes at a time. Intermediate arrays use many times the memory of their input text.
SLICE_BYTES = 1 << 20


def split_words(text: Column | str) -> Column:
    """Split text into words. Splitting on a single character is much faster than using a regular expression."""
    normalized = coalesce(text, lit(""))
    for character in "\t\n\v\f\r":
        normalized = replace(normalized, lit(character), lit(" "))
    return array_remove(F.split(normalized, " "), "")


def run_offsets(run_lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, given the run lengths."""
    return np.cumsum(run_lengths) - run_lengths


def positions_within_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return the 0-based index of each element within its run."""
    return np.arange(run_lengths.sum()) - np.repeat(
        run_offsets(run_lengths), run_lengths
    )


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split rows into ranges whose total size exceeds ``limit`` by at most one row."""
    split_points = np.flatnonzero(np.diff(run_offsets(sizes) // limit)) + 1
    return pairwise([0, *split_points.tolist(), len(sizes)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``limit`` bytes in its ``text`` column."""
    for batch in batches:
        for start, end in slice_bounds(byte_lengths(batch["text"]), limit):
            yield batch[start:end]
            pa.default_memory_pool().release_unused()


def text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` to slices of a text column and any additional columns."""

    def apply_in_slices(*columns):
        bounds = slice_bounds(byte_lengths(columns[0]), SLICE_BYTES)
        return pa.concat_arrays(
            [
                function(*(column[start:end] for column in columns))
                for start, end in bounds
            ]
        )

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts. ``owner`` is each word's row index, ``counts`` each text's word count."""

    values: pa.Array
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split the texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = byte_lengths(tokens) > 0
        row_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        return cls(
            tokens.filter(is_word),
            row_indices,
            np.bincount(row_indices, minlength=len(texts)),
        )

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's position in its text and the number of words remaining, including itself."""
        positions = positions_within_runs(self.counts)
        return positions, self.counts[self.owner] - positions
