"""Vectorized word tokenization and hashing on UTF-8 bytes."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.ragged import ranges, sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_set(members: bytes) -> bytes:
    """Build a byte membership lookup table for ``has_bytes``."""
    return bytes(byte in members for byte in range(256))


def has_bytes(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to the lookup table's set."""
    return np.frombuffer(data.translate(table), bool)


SPACE_BYTES = byte_set(string.whitespace.encode())
_TERM_BYTES = byte_set(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of integers."""
    return splitmix64(
        first.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
        + second.astype(np.uint64, copy=False)
    )


def hash_lists(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each list of integers."""
    return sums(hash_pairs(ranges(1, lengths), values), lengths)


def to_byte_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


class Words(NamedTuple):
    """The start and end byte offsets of the words in ``data``, and the word count of each text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = hash_pairs(
            lengths, chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) >> 3
        offsets = np.repeat(self.starts[long_words], tail_counts) + 8 * ranges(
            1, tail_counts
        )
        sizes = np.minimum(np.repeat(self.ends[long_words], tail_counts) - offsets, 8)
        hashes[long_words] = hash_pairs(
            hashes[long_words],
            hash_lists(chunks[offsets] & _LOW_BYTE_MASKS[sizes], tail_counts),
        )
        return hashes

    def stems(self, sizes: Iterable[int]) -> Iterator["Words"]:
        """For each size, yield the word prefixes of that many characters, skipping shorter words."""
        char_offsets = np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 != 0x80)
        start_indices = np.searchsorted(char_offsets, self.starts)
        for size in sizes:
            ends = char_offsets.take(start_indices + size, mode="clip")
            is_long_enough = (start_indices + size < len(char_offsets)) & (
                ends <= self.ends
            )
            yield Words(
                self.data,
                self.starts[is_long_enough],
                ends[is_long_enough],
                sums(is_long_enough, self.counts),
            )


def find_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace, without normalization."""
    data, offsets = _to_delimited_buffer(texts)
    return _words_from_mask(~has_bytes(data, SPACE_BYTES), data, offsets)


def find_terms(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    data, offsets = _to_delimited_buffer(pc.utf8_lower(cleaned))
    return _words_from_mask(has_bytes(data, _TERM_BYTES), data, offsets)


def _to_delimited_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    return to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def _words_from_mask(
    is_word_byte: np.ndarray, data: bytes, offsets: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))
