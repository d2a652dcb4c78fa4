"""A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from tokenizers import Tokenizer

# Default split pattern of the byte-level pre-tokenizer, used when the file does not specify one.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
# Split pattern for vocabularies with an end-of-word suffix. It drops whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_NO_MERGE = 1 << 29
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Token strings encode printable bytes as themselves, and all other bytes as code points starting at 256.
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
# All Unicode versions agree on Latin letters and general punctuation. Other text is normalized and split with the
# Unicode tables of the ``tokenizers`` library, which defines the file format.
_STABLE_CHARS = "".join(map(chr, [*range(0x250), *range(0x2010, 0x205F)]))
_VERSION_DEPENDENT = re.compile(f"[^{re.escape(_STABLE_CHARS)}]")
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def compute_max_lookahead(
    merges: Iterable[tuple[str, str]], word_suffix: str = ""
) -> int:
    """Return the maximum number of trailing bytes whose tokenization can change when more input arrives.

    New input changes the token at the boundary. That can change whether its left neighbor merges with it, and so on,
    but each step requires a later merge than the previous one (Berglund and van der Merwe, "Formalizing BPE
    Tokenization", 2023). ``lookahead`` maps each token to the byte length of the longest such chain in which it is
    the leftmost changed token.
    """
    lookahead, merge_inputs = Counter(), set()
    for left, right in merges:
        if left + right in merge_inputs:
            raise ValueError(
                f"The token {left + right!r} is merged before it is made, so no lookahead is sufficient."
            )
        merge_inputs.update((left, right))
        lookahead[left] = max(
            lookahead[left], len(left.removesuffix(word_suffix)) + lookahead[right]
        )
        lookahead[left + right] = max(lookahead[left + right], lookahead[left])
    return max(lookahead.values(), default=0)


def _get_pipeline_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _split_pattern(config: dict) -> str:
    """Return the pre-tokenizer's split pattern, or raise ``ValueError`` if the tokenizer is unsupported."""
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    options = [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ]
    for token in config["added_tokens"]:
        options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if model["type"] == "BPE" and decoder["type"] == "ByteLevel" and not any(options):
        match _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                return BYTE_LEVEL_PATTERN
            case [
                {
                    "type": "Split",
                    "behavior": "Removed",
                    "invert": True,
                    "pattern": {"Regex": pattern},
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if (
                pattern == WORD_PATTERN
            ):
                return WORD_PATTERN
    raise ValueError(
        "Only plain byte-level BPE, with or without word-end marks, is supported."
    )


def _compile_for_stable_chars(pattern: str) -> re.Pattern:
    """Compile a split pattern for ``_STABLE_CHARS``, expanding the Unicode classes that ``re`` does not support."""
    for category in "LN":
        category_chars = "".join(
            char
            for char in _STABLE_CHARS
            if unicodedata.category(char).startswith(category)
        )
        pattern = pattern.replace(rf"\p{{{category}}}", category_chars)
    # Unlike Unicode, Python treats the four information separators as whitespace.
    whitespace = "".join(
        char
        for char in _STABLE_CHARS
        if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
    )
    return re.compile(pattern.replace(r"\s", whitespace))


class Vocabulary:
    """Token and merge lookup tables used by the BPE transducers."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        pattern = _split_pattern(config)
        self._pattern = _compile_for_stable_chars(pattern)
        token_to_id = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]

        steps = _get_pipeline_steps(config["normalizer"], "normalizers")
        ignorable_steps = [_WHITESPACE_NORMALIZER] if pattern == WORD_PATTERN else []
        if any(
            step["type"] not in ("NFC", "Lowercase") and step not in ignorable_steps
            for step in steps
        ):
            raise ValueError(
                "Only NFC and lower-casing are supported as normalisation."
            )
        self._lower_cases = {"type": "Lowercase"} in steps
        preprocessor = Tokenizer.from_str(
            json.dumps(
                config
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            )
        )
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer

        self.lookahead = compute_max_lookahead(merges, word_suffix)
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_chars = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        self.byte_ids = [token_to_id[char] for char in byte_chars]
        self.last_byte_ids = [token_to_id[char + word_suffix] for char in byte_chars]
        self._merged_ids = [token_to_id[left + right] for left, right in merges]
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(token_to_id.values()) + 1)
        ]
        for rank, (left, right) in enumerate(merges):
            self._ranks[token_to_id[left]][token_to_id[right]] = rank

        self.has_decoder = config["decoder"] is not None
        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | self.special_ids).items()
        }
        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        self.marks_word_ends = bool(word_suffix)
        self.token_names = pa.array(
            [f"{token} ".encode() if token else b"" for token in tokens], pa.binary()
        )
        self.token_bytes = pa.array(
            [self._bytes(token or "", word_suffix) for token in tokens], pa.binary()
        )

    def _bytes(self, token: str, word_suffix: str) -> bytes:
        if token in self.special_ids:
            return token.encode()
        stem = token.removesuffix(word_suffix)
        return bytes(map(_CHAR_TO_BYTE.__getitem__, stem)) + b" " * (stem != token)

    def normalize(self, text: str) -> str:
        if self._normalizer is not None and _VERSION_DEPENDENT.search(text):
            return self._normalizer.normalize_str(text)
        return text.lower() if self._lower_cases else text

    def split(self, text: str) -> list[str]:
        """Split normalized text into words. Merges never cross word boundaries."""
        if _VERSION_DEPENDENT.search(text):
            return [
                text[start:end]
                for _, (start, end) in self._splitter.pre_tokenize_str(text)
            ]
        return self._pattern.findall(text)

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply BPE merges to a short token list in place, lowest rank first and leftmost first on ties."""
        ranks = self._ranks
        pair_ranks = [
            ranks[left].get(right, _NO_MERGE) for left, right in zip(tokens, tokens[1:])
        ]
        while pair_ranks and (rank := min(pair_ranks)) != _NO_MERGE:
            index = pair_ranks.index(rank)
            tokens[index] = merged_id = self._merged_ids[rank]
            del tokens[index + 1], pair_ranks[index]
            if index:
                pair_ranks[index - 1] = ranks[tokens[index - 1]].get(
                    merged_id, _NO_MERGE
                )
            if index < len(pair_ranks):
                pair_ranks[index] = ranks[merged_id].get(tokens[index + 1], _NO_MERGE)
        return tokens
