"""Count the tokens of a byte-level BPE tokenizer without encoding whole texts.

Most pre-tokens in ordinary text are a single token. Each vocabulary string is encoded once up front to verify that it
yields exactly one token. Tasks count those strings by lookup and run BPE merges only for the remaining pre-tokens.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tailback.llm.texts import split_batches, select_texts
from tailback.llm.tokenizing import byte_level

# Per-task cache limits for pre-tokens that need BPE merges: number of entries and pre-token length.
MAX_REMEMBERED, MAX_REMEMBERED_CHARS = 600_000, 40

# The byte-level pre-tokenizer regex, with placeholders for its character classes.
_PRE_TOKEN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
_SUPPLEMENTARY = re.compile("[\U00010000-\U0010ffff]")


@dataclass(frozen=True)
class SingleTokenVocabulary:
    """A tokenizer's single-token strings and split patterns. Bounded by vocabulary size and reusable across jobs."""

    tokenizer_json: str
    strings: list[str]
    pre_token_pattern: str
    special_pattern: str


def build_single_token_vocabulary(tokenizer_path: str) -> SingleTokenVocabulary:
    """Find the vocabulary strings that encode to exactly one token.

    Being in the vocabulary isn't enough: a token may contain a partial character or be unreachable by BPE merges.
    Raises ``ValueError`` unless the file describes plain byte-level BPE.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    decode = tokenizer.decoder.decode
    tokenize = tokenizer.model.tokenize
    strings = {
        decode([token]) for token in tokenizer.get_vocab(with_added_tokens=False)
    }
    special_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    return SingleTokenVocabulary(
        tokenizer_json,
        strings=sorted(
            text for text in strings if len(tokenize(byte_level(text))) == 1
        ),
        pre_token_pattern=_PRE_TOKEN.format(**_character_classes(tokenizer)),
        special_pattern="|".join(map(re.escape, special_tokens)) or "(?!)",
    )


def count_tokens(documents: DataFrame, vocabulary: SingleTokenVocabulary) -> DataFrame:
    """Return the ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` of each row, without a shuffle.

    Counts match the tokenizer's with no added tokens, truncation or padding; a special token in the text counts as
    one token. Null text is treated as empty. Duplicate rows and null ids are counted like any other row.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(
        vars(vocabulary)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(SingleTokenVocabulary(**broadcast_vocabulary.value))
        for batch in split_batches(batches):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = pa.array(
                map(counter.count, batch["text"].to_pylist()), pa.int64()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return (
        select_texts(documents)
        .drop("version")
        .mapInArrow(count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    )


class TokenCounter:
    """Counts tokens for the texts in a single task."""

    def __init__(self, vocabulary: SingleTokenVocabulary) -> None:
        tokenizer = Tokenizer.from_str(vocabulary.tokenizer_json)
        self._lengths = _TokenCountCache(vocabulary.strings, tokenizer.model.tokenize)
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._pre_token = re.compile(vocabulary.pre_token_pattern)
        self._special = re.compile(vocabulary.special_pattern)

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        return (
            len(parts)
            - 1
            + sum(
                sum(map(self._lengths.__getitem__, self._pre_tokens(part)))
                for part in parts
            )
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if text.isascii() or not _SUPPLEMENTARY.search(text):
            return self._pre_token.findall(text)
        return [
            text[start:stop]
            for _, (start, stop) in self._pre_tokenizer.pre_tokenize_str(text)
        ]


class _TokenCountCache(dict):
    """Caches token counts by pre-token. Seeded with the single-token strings; a cache miss runs the BPE merges."""

    def __init__(
        self, single_token_strings: list[str], tokenize: Callable[[str], list]
    ) -> None:
        self._proved = dict.fromkeys(single_token_strings, 1)
        self._merge = tokenize
        super().__init__(self._proved)

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= len(self._proved) + MAX_REMEMBERED:
            self.clear()
            self.update(self._proved)
        token_count = len(self._merge(byte_level(pre_token)))
        if len(pre_token) <= MAX_REMEMBERED_CHARS:
            self[pre_token] = token_count
        return token_count


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (
            model["type"],
            pre_tokenizer.get("type"),
            (config["decoder"] or {}).get("type"),
        )
        == ("BPE", "ByteLevel", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _character_classes(tokenizer: Tokenizer) -> dict[str, str]:
    """Infer the tokenizer's letter, number and space classes below U+10000, regardless of its Unicode version.

    A character belongs to a class if it forms a single pre-token with that class's example character.
    """
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    examples = {"letter": "a", "number": "0", "space": "\t"}
    members = {name: [] for name in examples}
    for character in map(chr, [*range(0xD800), *range(0xE000, 0x10000)]):
        for name, example in examples.items():
            if len(pre_tokenize(example + character)) == 1:
                members[name].append(character)
                break
    return {
        name: re.escape("".join(characters)) for name, characters in members.items()
    }
