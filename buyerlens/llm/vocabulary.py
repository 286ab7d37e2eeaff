"""Vocabulary loading and pre-tokenization for byte-pair encoding (BPE).

Two tokenizer formats are supported. One uses an end-of-word suffix, lowercases text and drops
whitespace. The other is lossless: it preserves every byte and attaches a space to the next word.
"""

import json
import os
import re
from collections.abc import Collection
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import pyarrow as pa
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from buyerlens.llm.bpe_trie import ALPHABET_SIZE

DEFAULT_FILE = "word_bpe_49k.json"

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Pre-tokenization patterns for the two formats: contractions, letters, digits, symbols, whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOSSLESS_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The Latin blocks are consistent across Unicode versions and contain no combining characters.
_NON_LATIN_PATTERN = f"[^\0-{chr(0x24F)}]"

# No word has non-whitespace after a newline, so this prefix distinguishes special tokens from words.
SPECIAL_TOKEN_MARKER = "\n"


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary. ``merges`` uses ``bpe_trie`` token indices, which ``ids`` maps to the file's IDs.

    ``spellings`` maps each token ID to its bytes if ``lossless``, otherwise to its token string.
    """

    merges: list[tuple[int, int]]
    ids: list[int]
    special_ids: dict[str, int]
    spellings: pa.Array
    lossless: bool

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        lossless = _is_lossless(config)
        if not (
            _is_plain_bpe(config) and (lossless or _uses_end_of_word_suffix(config))
        ):
            raise ValueError(
                f"{path} is no byte-pair encoding that is lossless or marks word ends"
            )
        alphabet = _bytes_to_unicode()
        base_tokens = alphabet + [
            char + (model.get("end_of_word_suffix") or "") for char in alphabet
        ]
        merged_tokens = [left + right for left, right in model["merges"]]
        if len(set(merged_tokens).difference(base_tokens)) != len(merged_tokens):
            raise ValueError(f"{path} has several merges that make the same token")
        token_to_index = {token: base_tokens.index(token) for token in base_tokens}
        token_to_index |= {
            token: index for index, token in enumerate(merged_tokens, ALPHABET_SIZE)
        }
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(
            merges=[
                (token_to_index[left], token_to_index[right])
                for left, right in model["merges"]
            ],
            ids=[model["vocab"][token] for token in base_tokens + merged_tokens],
            special_ids=special_ids,
            spellings=_build_decode_table(model["vocab"] | special_ids, lossless),
            lossless=lossless,
        )


class PreTokenizer:
    """Splits text into normalised words and ``SPECIAL_TOKEN_MARKER``-prefixed special tokens."""

    def __init__(self, special_tokens: Collection[str], lossless: bool) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        special_pattern = "|".join(map(re.escape, longest_first)) or "(?!)"
        word_pattern = _LOSSLESS_PATTERN if lossless else _WORD_PATTERN
        steps = [] if lossless else [normalizers.NFC(), normalizers.Lowercase()]
        self._lossless = lossless
        self._special = re.compile(f"({special_pattern})")
        self._unusual = re.compile(f"{_NON_LATIN_PATTERN}|{special_pattern}")
        self._word = regex.compile(word_pattern)
        self._normalizer = normalizers.Sequence(steps)
        self._splitter = pre_tokenizers.Split(
            Regex(word_pattern), "removed", invert=True
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text. Non-Latin text uses ``tokenizers``, whose Unicode tables differ from Python's."""
        if not self._unusual.search(text):
            return self._word.findall(text if self._lossless else text.lower())
        pretokens = []
        for segment, *special_tokens in batched(self._special.split(text), 2):
            words = self._splitter.pre_tokenize_str(
                self._normalizer.normalize_str(segment)
            )
            pretokens += [word for word, _ in words] + [
                SPECIAL_TOKEN_MARKER + token for token in special_tokens
            ]
        return pretokens


def _is_plain_bpe(config: dict) -> bool:
    """Return whether merges alone determine a word's tokens and special tokens match verbatim."""
    model = config["model"]
    match_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in match_options
        )
    )


def _uses_end_of_word_suffix(config: dict) -> bool:
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        bool(config["model"].get("end_of_word_suffix"))
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": _WORD_PATTERN}
        and not (steps[1]["use_regex"] or steps[1]["add_prefix_space"])
        and config["decoder"] is None
    )


def _is_lossless(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    return (
        not config["model"].get("end_of_word_suffix")
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )


def _build_decode_table(token_to_id: dict[str, int], as_bytes: bool) -> pa.Array:
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    if as_bytes:
        byte_decoder = {
            char: bytes([byte]) for byte, char in enumerate(_bytes_to_unicode())
        }
        for token_id, token in id_to_token.items():
            id_to_token[token_id] = b"".join(
                byte_decoder.get(char) or char.encode() for char in token
            )
    return pa.array(
        [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
    )


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in chars
    ]
