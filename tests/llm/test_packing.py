"""Tests that packing puts each token in exactly one chunk and builds full, cost-balanced sequences."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir
from varve.llm.packing import assemble_sequences, bin_pack_chunks, pack_documents
from varve.llm.queries import TOKENIZER_FILE, packed_sequences
from varve.llm.tokens import Encoder, Vocabulary

EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\u00a0",
        "\u0301",
        "\u030c",
        "Σ",
        "İ",
        "J",
        "a",
        "7",
        "~",
    ),
    *("'s", ".", ",", "!", "Word", "<|endoftext|>", "<|Endoftext|>"),
]


def load_vocabulary(name: str, by_word: bool) -> Vocabulary:
    return Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"]) / name, 2, by_word)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(TOKENIZER_FILE, by_word=True)


def make_reference_encoder(vocabulary: Vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def get_sequence_lengths(chunks) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous and non-empty."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] and chunk.length > 0
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_per_word_encoding_matches_reference_tokenizer(vocabulary):
    reference_encoder = make_reference_encoder(vocabulary)
    encoder = Encoder(vocabulary, np.dtype("<u4"))

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            )
        )
    )
    def assert_matches_reference(texts):
        encoded = encoder.encode([text.encode() for text in texts])
        assert encoded == [reference_encoder(text).tobytes() for text in texts]

    assert_matches_reference()


def test_packs_all_sample_tokens_with_minimal_padding(spark, vocabulary):
    reference_encoder = make_reference_encoder(vocabulary)
    corpus_dir = sample_dir("sf0.001")
    tokens_by_doc = {
        doc["doc_id"]: reference_encoder(doc["text"])
        for doc in read_rows(corpus_dir, "documents")
    }
    chunks = sorted(packed_sequences(spark, corpus_dir).collect())
    packed_counts = defaultdict(int)
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) <= 4096 and 4096 * len(lengths) - sum(lengths) < 4096


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_across_multiple_pools(spark, name, by_word):
    vocabulary = load_vocabulary(name, by_word)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n, n) for n in range(60)),
                generate_text(0, 4000),
            ]
        )
    ]
    rows += [rows[20], rows[-1], (None, "no id")]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    packed = pack_documents(docs, vocabulary, capacity=64, pool_sequences=100).cache()

    reassembled = defaultdict(bytes)
    for chunk in packed.orderBy("start").collect():
        reassembled[chunk.doc_id, chunk.copy] += chunk.token_ids
    reference_encoder = make_reference_encoder(vocabulary)
    expected = Counter(
        (doc_id, reference_encoder(text).tobytes()) for doc_id, text in rows
    )
    assert (
        Counter((doc_id, token_ids) for (doc_id, _), token_ids in reassembled.items())
        == expected
    )
    assert max(get_sequence_lengths(packed.collect())) == 64
    assert {len(row.token_ids) for row in assemble_sequences(packed, 64).collect()} == {
        64 * 4
    }

    repacked = pack_documents(
        docs.repartition(3), vocabulary, capacity=64, pool_sequences=100
    )
    assert collect_sorted_rows(repacked) == collect_sorted_rows(packed)


def test_bin_packing_balances_sequence_costs_better_than_concatenation():
    lengths = (
        np.random.default_rng(0)
        .lognormal(5.5, 0.9, 3000)
        .clip(1, 2000)
        .astype(np.int64)
    )
    _, _, chunk_lengths, sequence_ids, _ = bin_pack_chunks(lengths, 4096, 1e-3).T
    packed_costs = np.bincount(sequence_ids, chunk_lengths + 1e-3 * chunk_lengths**2)

    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 4096))
    concat_costs = np.bincount(
        boundaries[:-1] // 4096, np.diff(boundaries) + 1e-3 * np.diff(boundaries) ** 2
    )
    assert len(packed_costs) == len(concat_costs)
    assert (
        packed_costs.std() < 0.7 * concat_costs.std()
        and packed_costs.max() < concat_costs.max()
    )


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()
