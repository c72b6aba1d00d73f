"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from residua.llm.merges import Merges
from residua.llm.texts import byte_lengths, positions_within_runs, split_text_batches

ID_TYPE = np.dtype("<u4")
TOKEN_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

# Maps non-null texts to their token ids, serialized as bytes.
Encoder = Callable[[pa.Array], pa.Array]

_SLICE_BYTES = 8 << 20
# A plain word consists of Latin-1 letters, which Unicode normalization does not change, optionally followed by
# these punctuation characters, none of which starts a contraction or special token.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_MARKS = ".,;:!?#$%&*"
_MAX_PLAIN_BYTES = 48

_PROBE_TEXTS = [
    " It's\n\n 12,  o'clock\t.\r\nnow ",
    "a Hello, ABC. camelCase unzqxtokenisable",
    f"Éßàíÿ{_PLAIN_MARKS}",
]


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids_per_text = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(token_ids, ID_TYPE).tobytes() for token_ids in ids_per_text],
        pa.binary(),
    )


def _encode_distinct(encode: Encoder, words: pa.Array) -> pa.Array:
    dict_encoded = words.dictionary_encode()
    return encode(dict_encoded.dictionary).take(dict_encoded.indices)


def _encode_by_word(encode: Encoder, texts: pa.Array) -> pa.Array:
    words = pc.ascii_split_whitespace(texts)
    return pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, _encode_distinct(encode, words.values)),
        b"",
    )


def _encode_in_bulk(merges: Merges, encode_rest: Encoder, words: pa.Array) -> pa.Array:
    """Lowercase and BPE-encode plain words in bulk, using ``encode_rest`` for their punctuation and all other words."""
    letters = pc.ascii_rtrim(words, _PLAIN_MARKS)
    punctuation = pc.utf8_ltrim(words, _PLAIN_LETTERS)
    n_bytes = byte_lengths(letters)
    is_plain = (n_bytes + byte_lengths(punctuation) == byte_lengths(words)) & (
        n_bytes <= _MAX_PLAIN_BYTES
    )
    prefix_ids = _encode_distinct(
        merges.encode, pc.utf8_lower(pc.if_else(is_plain, letters, ""))
    )
    return pc.binary_join_element_wise(
        prefix_ids,
        _encode_distinct(encode_rest, pc.if_else(is_plain, punctuation, words)),
        b"",
    )


def text_encoder(definition: str) -> Encoder:
    """Return the fastest encoder that matches a tokenizer, given the contents of its ``tokenizers`` JSON file.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words, so each distinct
    word is encoded once. If it also only lowercases plain words and merges their bytes, those words are
    encoded in bulk. Both conditions are checked on probe texts, which include all of its added tokens.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    reference_encoder = partial(_encode_full_texts, tokenizer)
    word_encoders = [reference_encoder]
    # Skip bulk encoding for models that have no merges or lack an id for some byte.
    with suppress(KeyError):
        word_encoders.insert(
            0,
            partial(
                _encode_in_bulk,
                Merges(json.loads(tokenizer.to_str())["model"]),
                reference_encoder,
            ),
        )
    probes = pa.array(
        [
            *_PROBE_TEXTS,
            *_PLAIN_LETTERS,
            *map(str, tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    fast_encoders = (partial(_encode_by_word, encode) for encode in word_encoders)
    return next(
        (
            encode
            for encode in fast_encoders
            if encode(probes).equals(reference_encoder(probes))
        ),
        reference_encoder,
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split the ids into ``max_length`` chunks plus any remainder.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the submitting machine. Returns one row per chunk with
    ``doc_id``, ``start`` (the token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian 32-bit integers).

    A null or empty text produces only ``eos_token_id``. Long texts are not truncated. Every row
    is processed, including duplicates and rows with a null id. Other columns are ignored, and empty input
    gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Build the encoder once per non-empty task. A module-level cache could not be serialized with the task.
        eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()
        get_encoder = cache(text_encoder)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            encoded = get_encoder(definition)(
                batch["text"].cast(pa.string()).fill_null("")
            )
            encoded_with_eos = pc.binary_join_element_wise(encoded, eos_bytes, b"")
            ids_buffer = encoded_with_eos.buffers()[2]
            doc_tokens = byte_lengths(encoded_with_eos) // ID_TYPE.itemsize
            n_chunks = -(-doc_tokens // max_length)
            row_indices = np.repeat(np.arange(len(batch)), n_chunks)
            starts = positions_within_runs(n_chunks) * max_length
            lengths = np.minimum(doc_tokens[row_indices] - starts, max_length)
            offsets = np.r_[0, np.cumsum(lengths * ID_TYPE.itemsize)].astype(np.int32)
            chunks = pa.Array.from_buffers(
                pa.binary(), len(row_indices), [None, pa.py_buffer(offsets), ids_buffer]
            )
            columns = [
                batch["doc_id"].take(row_indices),
                starts,
                lengths,
                doc_tokens[row_indices],
                chunks,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, TOKEN_CHUNK_SCHEMA
    )
