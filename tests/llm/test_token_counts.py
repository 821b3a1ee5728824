"""Test that token counts summed over pre-tokens match the tokenizer's encoding of the full text."""

from __future__ import annotations

import os
import random
import re
import sys
from base64 import b64decode
from functools import partial
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from caseflow.llm.token_counts import count_tokens
from caseflow.llm.vocabularies import load_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    get_physical_plan,
    prose,
    create_docs_df,
    create_texts_df,
)


def get_vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_reference_encoder(path: str):
    """Return the tokenizer library's own function for encoding a full text into token IDs."""
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    if path.endswith(".json"):
        return partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    split_pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "test", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_counts_match(docs_df, name: str = "byte_bpe_50k.json", **options):
    rows = collect_sorted_by_id(
        count_tokens(docs_df, get_vocabulary_path(name), **options)
    )
    encode = load_reference_encoder(get_vocabulary_path(name))
    assert [
        row.text for row in rows if row.n_tokens != len(encode(row.text or ""))
    ] == []
    assert len(rows) == docs_df.count()


def generate_random_texts() -> list[str | None]:
    characters = (
        "a Z9'!éΣ中٣😀▁\n\t\r\x1c\x85\xa0\u2028\u180e\u0301\U00011f04\U0001e4f1"
    )
    fragments = [*characters, "  ", "'s", "'ll", "<|endoftext|>", "<|", "</s>"]
    rng = random.Random(3)
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(1500)),
        *map(prose, range(20)),
    ]


@pytest.mark.parametrize("broadcast_entries", [0, 40, 500_000])
def test_counts_are_independent_of_broadcast_size(as_if_huge, broadcast_entries):
    assert_counts_match(
        create_texts_df(as_if_huge, generate_random_texts()),
        broadcast_entries=broadcast_entries,
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"]
)
def test_counts_match_for_other_tokenizer_types(spark, name):
    assert_counts_match(create_texts_df(spark, generate_random_texts()), name)


def test_pre_tokenization_matches_tokenizer_across_unicode(spark):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[i : i + 200])
        for i in range(0, len(code_points), 200)
    ]
    assert_counts_match(create_texts_df(spark, texts))


def test_very_long_texts_and_words(spark):
    assert_counts_match(
        create_texts_df(
            spark,
            [
                prose(1, 200_000),
                "a" * 100_000,
                " " * 100_000 + "b",
                "\U00011f04" * 20_000,
            ],
        )
    )


def test_duplicate_rows_and_ids_are_counted_separately(spark):
    rows = [(1, "Hello world")] * 3 + [
        (1, "Hi"),
        (None, "a b c"),
        (None, "a b c"),
        (2, "x<|endoftext|>y"),
        (3, None),
    ]
    result = count_tokens(
        create_docs_df(spark, rows), get_vocabulary_path(), broadcast_entries=2
    ).collect()
    assert sorted(row.n_tokens for row in result) == [0, 1, 2, 2, 2, 3, 3, 3]


def test_dropped_text_column_is_not_a_shuffle_key(as_if_huge):
    plan = get_physical_plan(
        count_tokens(create_texts_df(as_if_huge, ["a"]), get_vocabulary_path()).drop(
            "text"
        )
    )
    assert "Exchange hashpartitioning" in plan and not re.search(
        r"Exchange hashpartitioning.*\btext#", plan
    )


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    Tokenizer(BPE()).save(str(tmp_path / "uncut.json"))
    with pytest.raises(ValueError, match="pre-token"):
        load_vocabulary(str(tmp_path / "uncut.json"))


def test_counts_match_when_task_exceeds_pre_token_counter_capacity(spark):
    texts = [
        " ".join(map(str, range(start, start + 150_000)))
        for start in (0, 140_000, 100_000)
    ]
    assert_counts_match(
        create_texts_df(spark, [*texts, "", None, "7 8"]).coalesce(1),
        broadcast_entries=1000,
    )
