"""Vectorized byte-pair encoding (BPE) merges for batches of short words."""

import numpy as np
import pandas as pd
import pyarrow as pa

from residua.llm.texts import byte_lengths

# A byte-level vocabulary maps these unprintable bytes to characters starting at U+0100, and all others to Latin-1.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]


def _drop_positions(matrix: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Drop the element at the given position from each row."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < positions[:, None],
        matrix[:, :-1],
        matrix[:, 1:],
    )


def _row_bytes(ids: np.ndarray) -> pa.Array:
    data = pa.py_buffer(ids.astype("<u4").tobytes())
    return pa.Array.from_buffers(
        pa.binary(4 * ids.shape[1]), len(ids), [None, data]
    ).cast(pa.binary())


class Merges:
    """Ranked BPE merges from the ``model`` section of a byte-level ``tokenizers`` file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        alphabet = [
            chr(
                256 + _UNPRINTABLE_BYTES.index(byte)
                if byte in _UNPRINTABLE_BYTES
                else byte
            )
            for byte in range(256)
        ]
        self._inner = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._final = np.array(
            [vocabulary[char + word_suffix] for char in alphabet], np.int32
        )
        ids = [
            vocabulary[token]
            for left, right in model["merges"]
            for token in (left, right, left + right)
        ]
        left, right, self._merged = np.array(ids, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum uint32 value if it has no merge rule."""
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    def _merge_once(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the leftmost lowest-rank pair in each row and recompute the ranks of the adjacent pairs."""
        rows = np.arange(len(ranks))
        positions = ranks.argmin(axis=1)
        symbols = _drop_positions(symbols, positions)
        symbols[rows, positions] = self._merged[ranks[rows, positions]]
        ranks = _drop_positions(ranks, positions)
        for starts in (positions - 1, positions):
            valid = np.flatnonzero((starts >= 0) & (starts < ranks.shape[1]))
            ranks[valid, starts[valid]] = self._ranks(
                symbols[valid, starts[valid]], symbols[valid, starts[valid] + 1]
            )
        return symbols, ranks

    def encode(self, words: pa.StringArray) -> pa.Array:
        """Encode each word as little-endian 32-bit token ids.

        Words with the same number of symbols are batched into a matrix. Each row with a mergeable pair applies
        one merge and moves to the next narrower matrix. The remaining rows are fully encoded.
        """
        _, offsets, data = words.buffers()
        starts = np.frombuffer(offsets, np.int32)[words.offset :]
        data = np.frombuffer(data, np.uint8)
        lengths = byte_lengths(words)
        encoded = [_row_bytes(np.zeros(((lengths == 0).sum(), 0)))]
        encoded_indices = [np.flatnonzero(lengths == 0)]
        merged = []
        for width in range(lengths.max(initial=0), 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            word_bytes = data[starts[new_indices, None] + np.arange(width)]
            byte_ids = np.hstack(
                [self._inner[word_bytes[:, :-1]], self._final[word_bytes[:, -1:]]]
            )
            new_batch = (
                new_indices,
                byte_ids,
                self._ranks(byte_ids[:, :-1], byte_ids[:, 1:]),
            )
            word_indices, symbols, ranks = map(np.concatenate, zip(new_batch, *merged))
            can_merge = (ranks < len(self._pairs)).any(axis=1)
            encoded.append(_row_bytes(symbols[~can_merge]))
            encoded_indices.append(word_indices[~can_merge])
            merged = (
                [
                    (
                        word_indices[can_merge],
                        *self._merge_once(symbols[can_merge], ranks[can_merge]),
                    )
                ]
                if can_merge.any()
                else []
            )
        return pa.concat_arrays(encoded).take(np.concatenate(encoded_indices).argsort())
