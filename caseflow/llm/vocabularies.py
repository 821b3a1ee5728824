"""Load a tokenizer file as a pre-tokenizer, which splits where no token can cross, and a piece counter."""

from __future__ import annotations

import base64
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization pattern and the Unicode whitespace characters.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BMP_SIZE = 2**16

PreTokenizer = Callable[[str], list[str]]
PieceCounter = Callable[[str], int]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: ``pre_tokens`` splits text; ``counter`` loads a piece counter from ``content`` on executors."""

    content: bytes
    pre_tokens: PreTokenizer
    counter: Callable[[bytes], PieceCounter]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a Hugging Face tokenizers ``.json``, a SentencePiece ``.model``, or a ``.tiktoken`` byte-level ranks file.

    The file only needs to exist on the driver. Tokenizers whose tokens can cross word boundaries are rejected.
    """
    content = Path(path).read_bytes()
    extension = Path(path).suffix
    if extension == ".tiktoken":
        return Vocabulary(content, _split_byte_level, _load_tiktoken_counter)
    if extension == ".model" and _respects_word_boundaries(content):
        return Vocabulary(
            content, _split_with_leading_spaces, _load_sentencepiece_counter
        )
    if extension == ".json" and (pre_tokenizer := _select_pre_tokenizer(content)):
        return Vocabulary(content, pre_tokenizer, _load_json_counter)
    raise ValueError(f"{path} is not a tokenizer that can be counted by pre-token")


def _select_pre_tokenizer(content: bytes) -> PreTokenizer | None:
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_contextual_tokens = any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if is_byte_level and not has_contextual_tokens and not config["normalizer"]:
        return (
            partial(
                _split_around_special_tokens,
                special="|".join(map(re.escape, special_tokens)),
            )
            if special_tokens
            else _split_byte_level
        )
    drops_whitespace = pre_tokenizer and not Tokenizer.from_buffer(
        content
    ).pre_tokenizer.pre_tokenize_str(" \n　")
    return (
        _split_on_whitespace
        if drops_whitespace and not re.search(r"\s", "".join(special_tokens))
        else None
    )


def _respects_word_boundaries(content: bytes) -> bool:
    model = SentencePieceProcessor(model_proto=content)
    return not any(
        "▁" in piece.lstrip("▁") for piece in model.id_to_piece(list(range(len(model))))
    )


@cache
def _byte_level_patterns() -> tuple[re.Pattern, re.Pattern, re.Pattern]:
    """Compile patterns to match a run of stable characters, to split such a run, and to split arbitrary text.

    Libraries use different Unicode versions and may disagree on whether a newer character is a letter. A character is
    stable if its class is unchanged since Unicode 3.2. Words with other characters are left for the tokenizer to split.
    """
    char_classes = defaultdict(list)
    for character in map(chr, range(_BMP_SIZE)):
        old_category = unicodedata.ucd_3_2_0.category(character)
        category = unicodedata.category(character)
        if (
            old_category != "Cn"
            and old_category[0] == category[0]
            and not re.match(f"[{_WHITESPACE_CHARS}]", character)
        ):
            char_classes[category[0] if category[0] in "LN" else "other"].append(
                re.escape(character)
            )
    letter, number, other = (
        "".join(char_classes[name]) for name in ("L", "N", "other")
    )
    stable_chars = letter + number + other
    split_pattern = rf" ?[{letter}]++|'(?:s|t|re|ve|m|ll|d)| ?[{number}]++| ?[{other}]++|[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]++"
    unstable_word = (
        rf" ?(?<![^{_WHITESPACE_CHARS}])[{stable_chars}]*+[^{_WHITESPACE_CHARS}]++"
    )
    return (
        re.compile(f"[{stable_chars}{_WHITESPACE_CHARS}]*+"),
        re.compile(split_pattern),
        re.compile(f"{unstable_word}|{split_pattern}"),
    )


def _split_byte_level(text: str) -> list[str]:
    stable_pattern, split_pattern, fallback_pattern = _byte_level_patterns()
    return (
        split_pattern if stable_pattern.fullmatch(text) else fallback_pattern
    ).findall(text)


def _split_around_special_tokens(text: str, special: str) -> list[str]:
    pre_tokens = re.findall(special, text)
    for part in re.split(special, text):
        pre_tokens += _split_byte_level(part)
    return pre_tokens


def _split_on_whitespace(text: str) -> list[str]:
    return re.findall(f"[^{_WHITESPACE_CHARS}]+", text)


def _split_with_leading_spaces(text: str) -> list[str]:
    """Split into words with leading spaces. SentencePiece encodes spaces as ▁ and prepends one to non-empty text."""
    return re.findall("[ ▁]+[^ ▁]*", f" {text}") if text else []


def _load_json_counter(content: bytes) -> PieceCounter:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda pre_token: len(tokenizer.encode(pre_token, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> PieceCounter:
    model = SentencePieceProcessor(model_proto=content)
    # Encode each word after a placeholder word so that SentencePiece does not give it another leading space.
    prefix_length = len(model.encode("a"))
    return lambda word: len(model.encode(f"a{word}")) - prefix_length


def _load_tiktoken_counter(content: bytes) -> PieceCounter:
    ranks = {
        base64.b64decode(piece): int(rank)
        for piece, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda pre_token: len(encoding.encode_ordinary(pre_token))
