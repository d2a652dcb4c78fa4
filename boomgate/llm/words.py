"""Vectorized word tokenization and shingling for batches of texts, using numpy arrays.

All separators are ASCII, so texts are processed as UTF-8 bytes without allocating a Python object per token.
"""

import string
from functools import cached_property

import numpy as np

SPACE = ord(" ")
_WHITE_SPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_CAPITALS = string.ascii_uppercase.encode()
_SMALL_LETTERS = string.ascii_lowercase.encode()

# Tokenization modes, as ``bytes.translate`` tables that map every separator to a space.
WHITESPACE_TABLE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
WHITESPACE_LOWER_TABLE = bytes.maketrans(
    _WHITE_SPACE + _CAPITALS, b" " * len(_WHITE_SPACE) + _SMALL_LETTERS
)
ALPHANUMERIC_LOWER_TABLE = bytes.maketrans(
    _NOT_ALPHANUMERIC + _CAPITALS, b" " * len(_NOT_ALPHANUMERIC) + _SMALL_LETTERS
)

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values in place."""
    values ^= values >> np.uint64(30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each value in a sorted array."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def is_repeated(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    mask = ~is_run_start(sorted_values)
    mask[:-1] |= mask[1:]
    return mask


class TokenizedTexts:
    """Tokens of a batch of texts, indexed across the batch. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: list[bytes], translation_table: bytes):
        # Pad the buffer so that an eight-byte read is safe at any position in a token.
        self._data = b" ".join([b"", *texts, b" " * 7]).translate(translation_table)
        in_token = np.frombuffer(self._data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash per token: the sum of its eight-byte chunk hashes, each salted with the remaining length."""
        lengths = self.ends - self.starts
        hashes = self._piece_hashes(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        if len(long_tokens):
            extra_chunks = (lengths[long_tokens] - 1) >> 3
            chunk_offsets = sizes_to_offsets(extra_chunks)[:-1]
            token_idx = np.repeat(long_tokens, extra_chunks)
            byte_offsets = 8 * (
                np.arange(len(token_idx)) - np.repeat(chunk_offsets, extra_chunks) + 1
            )
            chunk_hashes = self._piece_hashes(
                self.starts[token_idx] + byte_offsets, lengths[token_idx] - byte_offsets
            )
            hashes[long_tokens] += np.add.reduceat(chunk_hashes, chunk_offsets)
        return hashes

    def _piece_hashes(
        self, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        chunks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))[
            positions
        ]
        chunks <<= (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        chunks ^= remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA
        return _mix64(chunks)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-token shingle starting at each token, and whether it fits in its text."""
        hashes = self.hashes.copy()
        is_complete = np.ones(len(self.hashes), bool)
        for step in range(1, width):
            hashes *= _GOLDEN_GAMMA
            hashes[:-step] += self.hashes[step:]
            is_complete[self.offsets[1:][self.counts >= step] - step] = False
        return _mix64(hashes), is_complete

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A non-empty text under ``width`` tokens has one."""
        hashes, _ = self.shingles(width)
        for count in range(1, width):
            first_tokens = self.offsets[:-1][self.counts == count]
            combined_hashes = self.hashes[first_tokens]
            for step in range(1, count):
                combined_hashes = (
                    combined_hashes * _GOLDEN_GAMMA + self.hashes[first_tokens + step]
                )
            hashes[first_tokens] = _mix64(combined_hashes)
        sizes = np.maximum(self.counts - width + 1, self.counts > 0)
        multisets = (
            np.sort(hashes[start : start + size])
            for start, size in zip(self.offsets.tolist(), sizes.tolist())
        )
        return [multiset[is_run_start(multiset)] for multiset in multisets]

    def spelled(self, start: int, stop: int) -> str:
        """Return tokens ``start`` to ``stop`` (exclusive), all from one text, joined by single spaces."""
        return b" ".join(
            self._data[self.starts[start] : self.ends[stop - 1]].split()
        ).decode(errors="replace")
