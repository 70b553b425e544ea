"""Tests that token counts and ids match the Hugging Face tokenizers library."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from tailback.llm import queries, token_counts
from tailback.llm.token_counts import (
    TokenCounter,
    count_tokens,
    build_single_token_vocabulary,
)
from tailback.llm.tokenizing import Encoder, ids_to_bytes
from tests.building import read_rows
from tests.comparing import collect_sorted_tuples
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n'.,!<|>_09aZsdéÉßÿ×漢😀 ́　\x1f",
    "  ",
    "'ll",
    "'re",
    "the",
    "The",
    "<|endoftext|>",
]


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate random texts designed to cover every combination of adjacent character classes."""
    rng = random.Random(5)
    unicode_chars = [
        chr(code) for code in range(0, 0x20000, 37) if not 0xD800 <= code < 0xE000
    ]
    pools = (FRAGMENTS, FRAGMENTS * 100 + unicode_chars)
    return [
        "".join(rng.choices(pools[n % 2], k=rng.randint(1, 25))) for n in range(count)
    ]


@pytest.fixture(scope="module")
def whole_tokens(tokenizer_dir):
    return build_single_token_vocabulary(tokenizer_dir / queries.COUNTING_TOKENIZER)


def test_query_counts_match_reference_tokenizer(spark, corpus_dir, whole_tokens):
    tokenizer = Tokenizer.from_str(whole_tokens.tokenizer_json)
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(corpus_dir, "documents")
    }
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    assert collect_sorted_tuples(
        queries.token_counts(spark, corpus_dir), "*"
    ) == sorted(
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    )


def test_fuzz_counts_match_reference_tokenizer_with_small_cache(
    whole_tokens, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED", 2_000)
    counter = TokenCounter(whole_tokens)
    tokenizer = Tokenizer.from_str(whole_tokens.tokenizer_json)
    for text in [*generate_fuzz_texts(4_000), generate_text(50_000, "long")]:
        assert counter.count(text) == len(
            tokenizer.encode(text, add_special_tokens=False)
        ), repr(text)


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_encoder_matches_reference_tokenizer(tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    encoder = Encoder((tokenizer_dir / name).read_text(encoding="utf-8"))
    assert (encoder._merges is not None) == (name == queries.PACKING_TOKENIZER)
    latin1_text = " ".join(
        chr(code) * repeats for code in range(256) for repeats in (1, 2, 3, 7, 49)
    )
    for texts in (
        [
            *generate_fuzz_texts(4_000),
            *EDGE_CASE_TEXTS[1:],
            latin1_text,
            generate_text(5_000, "words"),
        ],
        [""],
        ["9"],
        ["a"],
    ):
        actual = encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
        assert actual == [
            ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]


def test_single_token_vocabulary_excludes_tokens_unreachable_by_merges(tmp_path):
    tokenizer = Tokenizer(
        models.BPE(
            {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5},
            [("a", "b"), ("a", "bc")],
        )
    )
    tokenizer.pre_tokenizer, tokenizer.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        decoders.ByteLevel(),
    )
    tokenizer.save(str(tmp_path / "small.json"))
    vocabulary = build_single_token_vocabulary(tmp_path / "small.json")
    assert vocabulary.strings == ["a", "ab", "b", "c"]
    assert TokenCounter(vocabulary).count("abc") == 2


def test_rejects_unsupported_tokenizer_type(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        build_single_token_vocabulary(tokenizer_dir / queries.PACKING_TOKENIZER)


def test_counts_every_row_and_handles_empty_input(spark, whole_tokens):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "é a"), (1, "é a"), (None, None)]), "n_tokens"
    )
    assert collect_sorted_tuples(count_tokens(docs_df, whole_tokens), "*") == [
        (None, 0, 0),
        (1, 4, 2),
        (1, 4, 2),
    ]
    assert count_tokens(documents(spark, []), whole_tokens).isEmpty()
