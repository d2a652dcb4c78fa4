"""A streaming encoder and decoder that accept chunks of any size and emit output as soon as it is final."""

import codecs
import re
import unicodedata
from array import array
from collections.abc import Iterator, Sequence

import numpy as np

from boomgate.llm.bpe.vocabulary import Vocabulary

WINDOW_CHARS = 1 << 16
# Longer words are neither cached nor buffered in full at the end of a window.
SHORT_WORD_CHARS = 40
# Trailing characters of an incomplete long word to split again with the next window. Longer than any contraction.
RESPLIT_CHARS = 4
WORD_CACHE_SIZE = 250_000
# Clear the cache after this many misses so that it adapts when the input language changes.
MISSES_PER_CACHE_RESET = 10 * WORD_CACHE_SIZE


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class WordMerger:
    """Tokenizes a single word incrementally, buffering at most about twice the vocabulary's lookahead."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.held = b""

    def feed(self, data: bytes, *, final: bool) -> list[int]:
        """Return the tokens that further input cannot change. With ``final``, flush all remaining tokens."""
        vocabulary = self._vocabulary
        tokens = []
        step = self._vocabulary.lookahead + 1
        for start in range(0, len(data), step):
            self.held += data[start : start + step]
            if len(self.held) > step:
                tokens += self._release(len(self.held) - step)
        if final and self.held:
            symbols = list(map(vocabulary.byte_ids.__getitem__, self.held))
            symbols[-1], self.held = vocabulary.last_byte_ids[self.held[-1]], b""
            tokens += vocabulary.merge(symbols)
        return tokens

    def _release(self, stable_bytes: int) -> list[int]:
        tokens, consumed = [], 0
        for token in self._vocabulary.merge(
            [self._vocabulary.byte_ids[byte] for byte in self.held]
        ):
            size = len(self._vocabulary.token_bytes[token].as_py())
            if consumed + size > stable_bytes:
                break
            tokens.append(token)
            consumed += size
        self.held = self.held[consumed:]
        return tokens


class _WordCache(dict):
    """Caches the packed token ids of frequent words."""

    def __init__(self, vocabulary: Vocabulary):
        self._merger = WordMerger(vocabulary)
        self._misses = 0

    def __missing__(self, word: str) -> bytes:
        ids = _pack_ids(self._merger.feed(word.encode(), final=True))
        self._misses += 1
        if self._misses % MISSES_PER_CACHE_RESET == 0:
            self.clear()
        if len(self) < WORD_CACHE_SIZE and len(word) <= SHORT_WORD_CHARS:
            self[word] = ids
        return ids


def _may_combine_with_previous(char: str) -> bool:
    """Check whether normalization may reorder or compose ``char`` with preceding text (marks, trailing Hangul jamo)."""
    return (
        unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")
        or 0x1160 <= ord(char) <= 0x11FF
    )


class Encoder:
    """Encodes text to token ids. Each of its three steps buffers only the input that the next chunk could affect.

    The buffers hold a possible special token prefix with any preceding combining marks, the last two words, and the
    merger's lookahead. The encoder can be reused after a ``final`` chunk.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._cache = _WordCache(vocabulary)
        self._open_word = WordMerger(vocabulary)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._longest_special = max(map(len, special_tokens), default=1)
        self._raw = self._normalized = ""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return len(self._raw) + len(self._normalized) + len(self._open_word.held)

    def feed(self, text: str, *, final: bool = False) -> np.ndarray:
        """Encode a chunk of text and return the token ids that are now final."""
        packed = []
        for start in range(0, len(text) or 1, WINDOW_CHARS):
            packed += self._read(
                text[start : start + WINDOW_CHARS],
                final and start + WINDOW_CHARS >= len(text),
            )
        return np.frombuffer(b"".join(packed), np.int32)

    def _read(self, window: str, final: bool) -> Iterator[bytes]:
        *segments, remainder = self._specials.split(self._raw + window)
        for plain_text, special_token in zip(segments[0::2], segments[1::2]):
            yield from self._split(plain_text, final=True)
            yield _pack_ids([self._vocabulary.special_ids[special_token]])
        boundary = (
            len(remainder) if final else max(len(remainder) - self._longest_special, 0)
        )
        while 0 < boundary < len(remainder) and _may_combine_with_previous(
            remainder[boundary]
        ):
            boundary -= 1
        self._raw = remainder[boundary:]
        yield from self._split(remainder[:boundary], final)

    def _split(self, plain_text: str, final: bool) -> Iterator[bytes]:
        text = self._normalized + self._vocabulary.normalize(plain_text)
        words, partial_word, self._normalized = self._vocabulary.split(text), "", ""
        if not final and words and text.endswith(words[-1]):
            last_word = words.pop()
            if len(last_word) > SHORT_WORD_CHARS:
                partial_word, self._normalized = (
                    last_word[:-RESPLIT_CHARS],
                    last_word[-RESPLIT_CHARS:],
                )
            else:
                self._normalized = (
                    text[text.rindex(words.pop(), 0, -len(last_word)) :]
                    if words
                    else last_word
                )
        if words and self._open_word.held:
            yield _pack_ids(self._open_word.feed(words.pop(0).encode(), final=True))
        yield b"".join(map(self._cache.__getitem__, words))
        yield _pack_ids(self._open_word.feed(partial_word.encode(), final=False))


class Decoder:
    """Decodes token ids to text, buffering an incomplete UTF-8 character or a separator space until more input arrives.

    Invalid byte sequences become U+FFFD, and unknown ids are skipped. If the tokenizer file defines no decoder, the
    output is space-separated token names; set ``readable`` to get the decoded text instead.
    """

    def __init__(self, vocabulary: Vocabulary, *, readable: bool = False):
        as_text = readable or vocabulary.has_decoder
        self._spellings = vocabulary.token_bytes if as_text else vocabulary.token_names
        self._adds_spaces = vocabulary.marks_word_ends or not as_text
        self._held = b""

    def feed(self, ids: Sequence[int] | np.ndarray, *, final: bool = False) -> str:
        """Decode ``ids`` and return the complete characters. The decoder can be reused after a ``final`` chunk."""
        ids = np.asarray(ids)
        tokens = self._spellings.take(
            ids[(ids >= 0) & (ids < len(self._spellings))].astype(np.int32, copy=False)
        )
        data = self._held + tokens.buffers()[2].to_pybytes()
        to_decode = data.removesuffix(b" ") if self._adds_spaces else data
        text, consumed = codecs.utf_8_decode(to_decode, "replace", final)
        self._held = b"" if final else data[consumed:]
        return text
