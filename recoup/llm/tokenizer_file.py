"""Read a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

Two layouts are supported: lowercased words with an end-of-word suffix and no whitespace, and
unnormalised text in which a space is attached to the following word. Anything else is rejected.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import regex
from tokenizers import Tokenizer

from recoup.llm.backtracking import Merges

# Offset added to a byte's symbol when it is the last byte of a word.
WORD_END_SHIFT = 256

_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}

# Pre-tokenization patterns for the two layouts. Merges never cross pre-token boundaries.
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The bare-word pattern for lowercased ASCII, which needs no further normalisation.
ASCII_WORDS = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


class Vocabulary(NamedTuple):
    """Tokenizer data for encoding and decoding. ``spellings`` maps each id to its decoded bytes."""

    merges: Merges
    special: dict[str, int]
    bare_words: bool
    splitter_json: str
    spellings: list[bytes]
    separator: bytes


def read_vocabulary(path: str) -> Vocabulary:
    """Load the vocabulary on the driver; executors don't need access to the file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    vocab = config["model"]["vocab"]
    bare_words = _has_bare_words(config)
    byte_chars = _bytes_to_unicode()
    alphabet = {vocab[char]: chr(byte) for byte, char in enumerate(byte_chars)}
    if bare_words:
        end_tokens = (char + model["end_of_word_suffix"] for char in byte_chars)
        alphabet |= {
            vocab[token]: chr(WORD_END_SHIFT + byte)
            for byte, token in enumerate(end_tokens)
        }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = Merges(
        alphabet,
        ((vocab[left], vocab[right], vocab[left + right]) for left, right in pairs),
    )

    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
    token_bytes = [b""] * (max((vocab | special).values()) + 1)
    for token, token_id in (vocab | special).items():
        is_byte_level = config["decoder"] and token not in special
        token_bytes[token_id] = (
            token.translate(byte_decoder).encode("latin-1")
            if is_byte_level
            else token.encode()
        )
    splitter_config = config | {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    separator = b"" if config["decoder"] else b" "
    return Vocabulary(
        merges, special, bare_words, json.dumps(splitter_config), token_bytes, separator
    )


def make_pre_tokenizer(vocabulary: Vocabulary) -> Callable[[str], list[str]]:
    """Return a function that normalises text and splits it into pre-tokens.

    Python and the ``tokenizers`` library use different Unicode versions, so the rare text with a
    character that has changed since Unicode 3.2 falls back to the library's pre-tokenizer.
    """
    find_pre_tokens = regex.compile(
        _BARE_WORD_PATTERN if vocabulary.bare_words else _SPACE_PREFIXED_WORD_PATTERN
    ).findall
    fallback = Tokenizer.from_str(vocabulary.splitter_json)
    stable_chars = "".join(
        char
        for char in map(chr, range(0x10000))
        if unicodedata.ucd_3_2_0.category(char) == unicodedata.category(char) != "Cn"
    )
    has_unstable_char = re.compile(f"[^{re.escape(stable_chars)}]").search

    def pre_tokenize(text: str) -> list[str]:
        if has_unstable_char(text):
            text = (
                fallback.normalizer.normalize_str(text)
                if vocabulary.bare_words
                else text
            )
            return [
                text[start:end]
                for _, (start, end) in fallback.pre_tokenizer.pre_tokenize_str(text)
            ]
        if vocabulary.bare_words:
            # The format lowercases per character, so the final-sigma rule must not apply.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [text] if text.isalpha() else find_pre_tokens(text)

    return pre_tokenize


def _has_bare_words(config: dict) -> bool:
    """Return whether the config uses the bare-word layout; raise if it is unsupported."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *leading_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _BARE_WORD_PATTERN},
        "behavior": "Removed",
    }
    has_end_suffix = bool(model.get("end_of_word_suffix"))
    layout = (
        config["normalizer"],
        leading_steps,
        last_step.get("use_regex"),
        has_end_suffix,
    )
    bare_words = layout == (
        _LOWERCASE_NORMALIZER,
        [word_split | {"invert": True}],
        False,
        True,
    )
    unsupported = [
        not bare_words and layout != (None, [], True, False),
        model.get("type") != "BPE",
        last_step.get("type") != "ByteLevel" or last_step.get("add_prefix_space"),
        config["decoder"] and config["decoder"]["type"] != "ByteLevel",
        *map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")),
    ]
    for token in config["added_tokens"]:
        unsupported += map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
        unsupported.append(re.search(r"\s", token["content"]))
    if any(unsupported):
        raise ValueError(
            "the tokenizer is not one of the supported kinds of byte-level BPE"
        )
    return bare_words


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused code point."""
    unused_code_points = iter(range(256, 512))
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]
