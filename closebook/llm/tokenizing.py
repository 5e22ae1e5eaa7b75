"""Encode texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct piece.

A *piece* is a word with its leading whitespace. In the supported tokenizers, pre-tokens never cross piece
boundaries, so a text's token ids are the concatenation of its pieces' ids and frequent pieces are encoded only once.
"""

import os
import string
from collections.abc import Callable
from itertools import chain
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from closebook.llm.ragged import lengths_to_offsets, slice_by_size, to_lists
from closebook.llm.words import SPACE_BYTES, byte_set, has_bytes, to_byte_buffer

# Use large chunks to amortize the cache lookup, which scans the whole cache for each chunk.
CHUNK_BYTES = 8 << 20

_CACHE_BYTES = 64 << 20
_CHARACTERS_PER_CALL = 2000
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_LETTER_BYTES = byte_set(string.ascii_letters.encode())
_STOP_BYTES = byte_set(b".,:;!?")
# Latin and Cyrillic letters. They never compose with each other, and their lowercase forms are context-independent.
_ALPHABET = "".join(
    filter(
        str.isalpha,
        map(chr, chain(range(0x80), range(0xC0, 0x100), range(0x400, 0x460))),
    )
)
_PROBE_TEXT = "It's 12 34,  isn't it?\n\n  Yes!\r\n\t«Déjà vu» \u00a0 end. \n"


class Pieces(NamedTuple):
    """The flattened pieces of a batch of texts and the piece count per text."""

    strings: pa.Array
    counts: np.ndarray


def split_pieces(texts: pa.Array, at_stops: bool = False) -> Pieces:
    """Split texts before each ASCII whitespace character that follows non-whitespace. Null texts have no pieces.

    If ``at_stops`` is set, also split between a letter and a punctuation mark, which yields fewer distinct pieces.
    """
    data, offsets = to_byte_buffer(texts)
    is_space = has_bytes(data, SPACE_BYTES)
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    if at_stops:
        is_boundary[1:-1] |= (
            has_bytes(data, _LETTER_BYTES)[:-1] & has_bytes(data, _STOP_BYTES)[1:]
        )
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (byte_values >= 0x80))
    is_boundary[
        multibyte_ends[
            np.isin(
                byte_values[multibyte_ends - 1].astype(int) << 8
                | byte_values[multibyte_ends],
                _UNICODE_SPACE_SUFFIXES,
            )
        ]
        + 1
    ] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    strings = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return Pieces(
        strings.cast(pa.string()), np.diff(np.searchsorted(boundaries, offsets))
    )


class WordEncoder:
    """Fast path for alphabetic words, for tokenizers that drop whitespace and use an end-of-word suffix.

    Each such word is a single pre-token that can be normalized one character at a time, so it can be passed directly
    to the tokenizer's model and the ids split on the suffix. A check on sample inputs determines whether the
    tokenizer is supported.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._model.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        letter_tokens = (
            "".join(tokenizer.encode(letter, add_special_tokens=False).tokens)
            for letter in _ALPHABET
        )
        self._spelling = {
            ord(letter): token_text.removesuffix(suffix or "")
            for letter, token_text in zip(_ALPHABET, letter_tokens)
        }
        self._spelling[ord(" ")] = " "
        self._is_exact = bool(suffix) and self._agrees_with(tokenizer)

    def takes(self, pieces: pa.Array) -> np.ndarray:
        """Return a mask of the pieces for which the fast path gives the same token ids as the full tokenizer."""
        if not self._is_exact:
            return np.zeros(len(pieces), bool)
        return pc.match_substring_regex(pieces, rf"^[\t-\r ]*[{_ALPHABET}]+$").to_numpy(
            False
        )

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per piece."""
        batch_sizes = [
            chunk.stop - chunk.start
            for chunk in slice_by_size(
                pc.binary_length(pieces).to_numpy(), _CHARACTERS_PER_CALL
            )
        ]
        joined = pc.binary_join(
            to_lists(pc.ascii_ltrim_whitespace(pieces), np.array(batch_sizes)), " "
        )
        texts = (text.translate(self._spelling) for text in joined.to_pylist())
        id_batches = (
            self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _agrees_with(self, tokenizer: Tokenizer) -> bool:
        added_tokens = (
            token.content.strip()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        if any(not content or content.isalpha() for content in added_tokens):
            return False
        pieces = [*_ALPHABET, *(space + _ALPHABET for space in string.whitespace)]
        expected = [
            tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces
        ]
        ids, lengths = self.encode(pa.array(pieces))
        return ids.tolist() == list(
            chain.from_iterable(expected)
        ) and lengths.tolist() == list(map(len, expected))


class PieceEncoder:
    """A tokenizer with a bounded cache of encoded pieces. Never adds special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.tokenizer.post_processor = None
        self._words = WordEncoder(self.tokenizer)
        self._known = pa.array([], pa.string())
        self._ids = np.empty(0, np.int32)
        self._lengths = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text."""
        pieces = split_pieces(texts, at_stops=True)
        cache_indices = self._entries(pieces.strings)
        piece_tokens = to_lists(self._ids, self._lengths).take(cache_indices)
        return piece_tokens.values.to_numpy(), np.diff(
            piece_tokens.offsets.to_numpy()[lengths_to_offsets(pieces.counts)]
        )

    def count(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece."""
        cache_indices = self._entries(pieces)
        return self._lengths[cache_indices]

    def _entries(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses."""
        if self._known.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget_later_half()
        dict_encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._known, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_word = self._words.takes(dict_encoded.dictionary.take(misses))
        for miss_indices, encode in (
            (misses[~is_word], self._encode_any),
            (misses[is_word], self._words.encode),
        ):
            if len(new_pieces := dict_encoded.dictionary.take(miss_indices)):
                cache_indices[miss_indices] = len(self._known) + np.arange(
                    len(miss_indices)
                )
                self._remember(new_pieces, *encode(new_pieces))
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache. Frequent pieces tend to appear early, so newer entries are rarer."""
        num_retained = len(self._known) // 2
        self._known, self._lengths = (
            self._known[:num_retained],
            self._lengths[:num_retained],
        )
        self._ids = self._ids[: self._lengths.sum()]

    def _remember(self, pieces: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._known = pa.concat_arrays([self._known, pieces])
        self._ids = np.concatenate([self._ids, ids])
        self._lengths = np.concatenate([self._lengths, lengths], dtype=np.int32)

    def _encode_any(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode consecutive pieces as one text for a 3x speedup, then split the token ids by character offset."""
        char_counts = pc.utf8_length(pieces).to_numpy()
        can_concatenate = pc.match_substring_regex(
            pieces, r"(?s)^[\t-\r ].*[^\pZ\t-\r\x{85}]$"
        ).to_numpy(False)
        is_run_start = ~can_concatenate | np.roll(~can_concatenate, 1)
        is_run_start[
            [chunk.start for chunk in slice_by_size(char_counts, _CHARACTERS_PER_CALL)]
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        piece_offsets = lengths_to_offsets(char_counts)
        texts = pc.binary_join(
            to_lists(pieces, np.diff(run_starts, append=len(pieces))), ""
        ).to_pylist()

        ids, relative_starts = [], []
        for encoding in (
            self.tokenizer.encode(text, add_special_tokens=False) for text in texts
        ):
            ids.append(encoding.ids)
            relative_starts.append(
                np.fromiter(map(itemgetter(0), encoding.offsets), np.int32)
            )
        token_starts = np.concatenate(relative_starts) + np.repeat(
            piece_offsets[run_starts], list(map(len, ids))
        )
        return np.fromiter(chain.from_iterable(ids), np.int32), np.diff(
            np.searchsorted(token_starts, piece_offsets)
        )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], PieceEncoder]:
    """Broadcast a tokenizer file and return a getter that lazily creates one encoder per Python worker.

    Raises ValueError if tokenization depends on context across whitespace, as pieces can't be encoded independently.
    """
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = PieceEncoder(definition).tokenizer
    pieces = split_pieces(pa.array([_PROBE_TEXT]), at_stops=True).strings.to_pylist()
    if [
        token_id for piece in pieces for token_id in tokenizer.encode(piece).ids
    ] != tokenizer.encode(_PROBE_TEXT).ids:
        raise ValueError(f"The tokens of {path} reach across white space.")
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> PieceEncoder:
        if "encoder" not in broadcast.value:
            # Each task has a single core, so the library's threads would only contend for it.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = PieceEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
