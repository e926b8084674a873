"""Tokenization and word hashes are consistent with a regex tokenizer on arbitrary text."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from varve.llm.tasks import iter_slice_bounds, iter_sorted_groups
from varve.llm.words import TokenizedTexts

TEXT_FRAGMENTS = [
    "a",
    "b",
    " ",
    "\n",
    "\x0b",
    "\x00",
    "\x1c",
    "é",
    " ",
    "x" * 7,
    "y" * 31,
]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, tokenized.hashes)))
        == len(set(expected))
        == len(set(tokenized.hashes))
    )


def test_windows_do_not_cross_text_boundaries():
    hashes, is_complete = TokenizedTexts([b"a b c", b"", b"a b", b"c"]).windows(2)
    assert is_complete.tolist() == [True, True, False, True, False, False]
    assert hashes[0] == hashes[3] and hashes[1] != hashes[4]


def test_slices_do_not_split_texts():
    assert list(iter_slice_bounds([b"", b"abcdef", b"a", b"abc", b""], 4)) == [
        (0, 2),
        (2, 4),
        (4, 5),
    ]


def test_groups_are_merged_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [], [2, 3])]
    groups = [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, ["key"])
    ]
    assert groups == [[1], [2, 2, 2], [3]]
