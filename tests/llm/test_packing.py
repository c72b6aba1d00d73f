"""Tests for tokenization, chunking and sequence packing against the reference tokenizer and exhaustive search."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from residua.llm import queries
from residua.llm.cutting_stock import (
    _build_initial_basis,
    solve_cutting_stock,
    price_patterns,
)
from residua.llm.merges import Merges
from residua.llm.packing import assemble_sequences, pack_pieces
from residua.llm.tokens import text_encoder, tokenize_and_chunk
from tests.llm.support import collect_multiset, read_table_rows, with_clashing_columns


def expected_pieces(rows, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_length):
            yield doc_id, start, len(ids), ids[start : start + max_length].tobytes()


def validate_and_yield_lengths(packed, max_length):
    sequences = defaultdict(list)
    for piece in packed:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert set(sequences) == set(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])]
            and sum(lengths) <= max_length
        )
        yield sum(lengths)


def test_pricing_finds_the_best_pattern_for_each_size():
    sizes = np.array([3, 4, 7, 9])
    prices = np.array([0.14, -0.1, 0.37, 0.45])
    feasible = [
        pattern
        for pattern in map(np.array, product(range(7), repeat=4))
        if pattern @ sizes <= 20
    ]
    for item, pattern in enumerate(price_patterns(sizes, prices, 20)):
        assert pattern @ sizes <= 20
        assert pattern @ prices == pytest.approx(
            max(candidate @ prices for candidate in feasible if candidate[item])
        )


def test_plan_is_optimal_where_greedy_packing_is_not():
    # Largest-first packing needs 11,000 bins here.
    plan = solve_cutting_stock(
        np.array([23, 26, 27, 51]), np.array([12_000, 6000, 6000, 6000]), 100
    )
    assert sum(n_bins for _, n_bins in plan) == 9000


def test_initial_basis_inverse_is_correct():
    basis, inverse = _build_initial_basis(
        np.arange(1, 201), np.random.default_rng(0).uniform(1, 50, 200), 200
    )
    assert np.allclose(inverse @ basis.T, np.eye(200))


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**11), min_size=1
    )
)
def test_plan_packs_every_item_exactly_once(histogram):
    sizes, counts = np.array(sorted(histogram.items())).T
    plan = solve_cutting_stock(sizes, counts, 64)
    assert (sum(n_bins * pattern for pattern, n_bins in plan) == counts).all()
    assert all(n_bins > 0 and 0 < pattern @ sizes <= 64 for pattern, n_bins in plan)


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_token_ids_match_tokenizer(
    odd_docs, odd_rows, tokenizer_dir, with_settings, file_name
):
    path = f"{tokenizer_dir}/{file_name}"
    with with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        pieces = collect_multiset(
            tokenize_and_chunk(with_clashing_columns(odd_docs), path, 1, 256).drop(
                "length"
            )
        )
    assert pieces == Counter(expected_pieces(odd_rows, path, 256))


@pytest.fixture(scope="module")
def word_tokenizer(tokenizer_dir):
    return Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")


@pytest.fixture(scope="module")
def word_encoder(word_tokenizer):
    return text_encoder(word_tokenizer.to_str())


def assert_same_ids(tokenizer, encode, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encode(pa.array(texts, pa.string())).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_matches_tokenizer_for_characters_in_any_word_position(
    word_tokenizer, word_encoder
):
    texts = [
        "_ _ab A_b. ab_ Éb,_ ab_!".replace("_", chr(code))
        for code in [*range(0x500), *range(0x2000, 0x2070)]
    ]
    assert_same_ids(word_tokenizer, word_encoder, texts)


def test_encoder_matches_tokenizer_on_vocabulary_and_repeated_letters(
    word_tokenizer, word_encoder
):
    words = [token.removesuffix("</w>") for token in sorted(word_tokenizer.get_vocab())]
    runs = [letters * n for letters in ("a", "o", "ha", "é") for n in range(70)]
    assert_same_ids(
        word_tokenizer,
        word_encoder,
        [*words, *map(str.__add__, words, words[::-7]), *runs],
    )


TEXT_PARTS = (
    *"abZÉßÿİΣ7 \n\x1c\xa0\u0301.,!#'<",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_PARTS) | st.text(max_size=2), max_size=20).map(
            "".join
        )
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(
    word_tokenizer, word_encoder, texts
):
    assert_same_ids(word_tokenizer, word_encoder, texts)


def test_plain_words_use_batched_bpe_merges(word_encoder, monkeypatch):
    seen, encode = [], Merges.encode
    monkeypatch.setattr(
        Merges,
        "encode",
        lambda self, words: seen.extend(words.to_pylist()) or encode(self, words),
    )
    word_encoder(pa.array(["Café, café CAFÉ! it's 42"]))
    assert seen == ["café", ""]


def test_plain_word_added_to_vocabulary_keeps_its_token_id(word_tokenizer):
    extended = Tokenizer.from_str(word_tokenizer.to_str())
    extended.add_tokens(["qzword"])
    assert_same_ids(
        extended, text_encoder(extended.to_str()), ["A qzword, and inqzwords."]
    )


def test_assembled_sequences_preserve_every_piece(odd_docs, odd_rows, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    packed = pack_pieces(
        with_clashing_columns(tokenize_and_chunk(odd_docs, path, 1, 600)),
        600,
        max_classes=128,
    )
    assert set(collect_multiset(packed, "size", "`a.b`")) == {("extra", "extra")}
    sequences = assemble_sequences(packed, 600, pad_id=7).collect()
    actual = Counter()
    assert sorted(validate_and_yield_lengths(packed.collect(), 600)) == sorted(
        sequence.n_tokens for sequence in sequences
    )
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 600
        )
        assert (ids[sequence.n_tokens :] == 7).all()
        actual.update(
            (piece.doc_id, piece.start, ids[piece.offset :][: piece.length].tobytes())
            for piece in sequence.pieces
        )
    assert actual == Counter(
        (doc_id, start, ids)
        for doc_id, start, _, ids in expected_pieces(odd_rows, path, 600)
    )


def test_rejects_pieces_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql("select 1 doc_id, 0 start, 2049 length"))


def test_empty_table(odd_docs):
    assert pack_pieces(queries.tokenize_with_checksums(odd_docs.limit(0))).isEmpty()


def test_sample_is_packed_losslessly_with_little_padding(
    spark, sample_dir, tokenizer_dir
):
    packed = queries.packed_documents(spark, sample_dir).collect()
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = expected_pieces(rows, f"{tokenizer_dir}/{queries.TOKENIZER_FILE}", 2048)
    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
        for piece in packed
    ]
    assert sorted(actual) == sorted(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert np.mean(list(validate_and_yield_lengths(packed, 2048))) > 0.99 * 2048
