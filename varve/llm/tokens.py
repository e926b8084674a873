"""Encode whole documents as token ids using a ``tokenizers`` tokenizer file."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from varve.llm.words import TokenizedTexts, lengths_to_offsets

MAX_CACHED_WORDS = 1 << 21
# Batch words to amortize tokenizer call overhead, with a rare single-token separator after each.
WORDS_PER_CALL = 128
SEPARATOR = b" ~ "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and the end-of-document token id, ``end_id``.

    Set ``by_word`` if the tokenizer splits on whitespace and discards it. Texts can then be encoded
    word by word, and each task caches the token ids per word, which is many times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Vocabulary":
        """Read the tokenizer file on the driver, so executors do not need a copy."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def id_type(self) -> np.dtype:
        """Return little-endian uint16 if it fits every token id, otherwise uint32."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


class Encoder:
    """Encodes UTF-8 texts as packed token ids. The end id is the only special token added."""

    def __init__(self, vocabulary: Vocabulary, id_type: np.dtype) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = vocabulary.by_word
        self._id_type = id_type
        self._end = np.array(vocabulary.end_id, id_type).tobytes()
        self._separator = self._ids(SEPARATOR)
        self._ignores_sentences = self._by_word and self._is_blind_to_sentences()
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        if not self._by_word:
            return [self._ids(text).tobytes() + self._end for text in texts]
        words = TokenizedTexts(
            _normalize_case_and_punctuation(texts) if self._ignores_sentences else texts
        )
        entries = self._entries_of(words)
        starts = self._bounds[entries]
        lengths = self._bounds[entries + 1] - starts
        offsets = lengths_to_offsets(lengths)
        ids = self._stored[
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        ]
        spans = pairwise(offsets[words.bounds])
        return [ids[start:end].tobytes() + self._end for start, end in spans]

    def _is_blind_to_sentences(self) -> bool:
        """Check that ``_normalize_case_and_punctuation`` preserves ids, even near added tokens."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        words = ["word", *(token.content for token in added_tokens)]
        sample = " ".join(f"{word}, {word.capitalize()}." for word in words).encode()
        return np.array_equal(
            self._ids(sample), self._ids(*_normalize_case_and_punctuation([sample]))
        )

    def _forget(self) -> None:
        """Reset the word cache.

        The sorted ``_hashes`` map to entry indices in ``_entries``. The token ids of entry ``i``
        are ``_stored[_bounds[i]:_bounds[i + 1]]``.
        """
        self._hashes, self._entries = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._stored, self._bounds = np.empty(0, self._id_type), np.zeros(1, np.int64)

    def _entries_of(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's cache entry index, tokenizing and caching any misses."""
        if len(self._hashes) > MAX_CACHED_WORDS:
            self._forget()
        codes, hashes = pd.factorize(words.hashes, sort=True)
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = positions == np.searchsorted(self._hashes, hashes, side="right")
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        if is_miss.any():
            word_batches = batched(
                words.spellings(word_indices[is_miss]), WORDS_PER_CALL
            )
            ids, lengths = map(np.concatenate, zip(*map(self._tokenize, word_batches)))
            new_entries = len(self._entries) + np.arange(len(lengths))
            self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
            self._entries = np.insert(self._entries, positions[is_miss], new_entries)
            self._bounds = np.append(
                self._bounds, len(self._stored) + np.cumsum(lengths)
            )
            self._stored = np.append(self._stored, ids)
        return self._entries[np.searchsorted(self._hashes, hashes)][codes]

    def _tokenize(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count per word."""
        if len(self._separator) == 1:
            ids = self._ids(SEPARATOR.join([*words, b""]))
            ends = np.flatnonzero(ids == self._separator)
            if len(ends) == len(words):
                return np.delete(ids, ends), np.diff(np.append(-1, ends)) - 1
        # Fall back to one call per word if the separator occurs in a word or is not a single token.
        ids_per_word = [self._ids(word) for word in words]
        return np.concatenate(ids_per_word), np.array(
            [len(ids) for ids in ids_per_word]
        )

    def _ids(self, text: bytes) -> np.ndarray:
        decoded = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(
            decoded, add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type)


def _normalize_case_and_punctuation(texts: Sequence[bytes]) -> list[bytes]:
    """Rewrite ``Word,`` as ``word ,`` to greatly reduce the number of distinct words.

    Only ASCII characters surrounded by ASCII are changed, since other characters may combine with
    their neighbours.
    """
    data = np.frombuffer(bytearray(b" ").join([b"", *texts, b""]), np.uint8)
    before = data[:-2]
    byte = data[1:-1]
    after = data[2:]

    def between(values: np.ndarray, low: str, high: str) -> np.ndarray:
        return (values >= ord(low)) & (values <= ord(high))

    def is_space(values: np.ndarray) -> np.ndarray:
        return (values == ord(" ")) | (values == ord("\n"))

    is_punct = (byte == ord(",")) | (byte == ord("."))
    splits = 1 + np.flatnonzero(between(before, "a", "z") & is_punct & is_space(after))
    byte[is_space(before) & between(byte, "A", "Z") & between(after, "a", "z")] += ord(
        "a"
    ) - ord("A")
    bounds = lengths_to_offsets([len(text) + 1 for text in texts])
    normalized = np.insert(data, splits, ord(" ")).tobytes()
    return [
        normalized[start:end]
        for start, end in pairwise(bounds + np.searchsorted(splits, bounds))
    ]
