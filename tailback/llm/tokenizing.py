"""Batch-encode texts with a ``tokenizers`` file, encoding each distinct word only once."""

import json
import re
import struct

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

# Byte-level vocabularies map bytes that aren't printable in Latin-1 to code points starting at 256.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_CHARACTERS = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]

# The pipeline of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN = re.compile(r"<\S+>")

# A plain word is Latin-1 letters plus any trailing punctuation that can't start a contraction or a special token.
_PLAIN_LETTERS = r"\A[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_MAX_PLAIN_BYTES = 48
_PLAIN_PUNCTUATION = '!"#$%&()*+,-./:;?'
# Keep merge batches small enough for their matrices to fit in the CPU cache.
_WORDS_PER_BATCH = 12_000


class Encoder:
    """Encodes texts as token ids, with no added tokens, truncation or padding.

    If the tokenizer drops whitespace, a text's ids are its words' ids concatenated. Each distinct word is then encoded
    once, and plain words (nearly all of them) use vectorized BPE merges. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._merges = (
            _BpeMerger(config["model"])
            if _supports_word_level_encoding(config)
            else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, serialized in the ``ids_to_bytes`` format."""
        if self._merges is None:
            return self._by_library(texts)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        return _concat_segments(
            self._encode_words(words.dictionary).take(words.indices),
            word_lists.offsets.to_numpy(),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a plain-letter prefix, which may be empty, followed by the remaining suffix."""
        stripped = pc.ascii_rtrim(words, _PLAIN_PUNCTUATION)
        sizes = pc.binary_length(stripped).to_numpy()
        is_plain = pc.match_substring_regex(stripped, _PLAIN_LETTERS).to_numpy(
            False
        ) & (sizes <= _MAX_PLAIN_BYTES)
        offsets = _get_offsets(words).repeat(2)[:-1]
        offsets[1::2] += sizes * is_plain
        segments = slice_bytes(words.buffers()[2], offsets).view(pa.string())
        prefixes = pc.utf8_lower(segments[::2]).dictionary_encode()
        suffixes = segments[1::2].dictionary_encode()
        batch_starts = range(0, len(prefixes.dictionary), _WORDS_PER_BATCH)
        prefix_tokens = [
            self._merges.apply(prefixes.dictionary.slice(start, _WORDS_PER_BATCH))
            for start in batch_starts
        ]
        segment_tokens = pa.concat_arrays(
            [*prefix_tokens, self._by_library(suffixes.dictionary)]
        )
        indices = np.column_stack(
            [
                prefixes.indices.to_numpy(),
                suffixes.indices.to_numpy() + len(prefixes.dictionary),
            ]
        )
        return _concat_segments(
            segment_tokens.take(indices.ravel()), np.arange(0, indices.size + 1, 2)
        )

    def _by_library(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [ids_to_bytes(encoding.ids) for encoding in encodings], pa.binary()
        )


class _BpeMerger:
    """Applies the merges of a byte-level BPE model to a batch of pre-tokens using vectorized operations."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner = np.array([vocab[chr(code)] for code in _BYTE_CHARACTERS])
        self._final = np.array([vocab[chr(code) + suffix] for code in _BYTE_CHARACTERS])
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] * len(vocab) + vocab[right] for left, right in merges]
        )
        self._merged = np.array([vocab[left + right] for left, right in merges])
        self._id_count = len(vocab)

    def apply(self, words: pa.Array) -> pa.Array:
        """Encode words in matrices by symbol count. A word's top-priority merge moves it to the next shorter matrix."""
        sizes = pc.binary_length(words).to_numpy()
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(
            words.buffers()[2], np.uint8, sizes.sum(), _get_offsets(words)[0]
        )
        symbols = self._inner[data]
        last_indices = (starts + sizes - 1)[sizes > 0]
        symbols[last_indices] = self._final[data[last_indices]]
        is_token = np.zeros(len(symbols), bool)

        active_starts = np.zeros(0, np.int64)
        active_symbols = np.zeros(0, np.int64)
        for size in range(sizes.max(initial=0), 0, -1):
            new_starts = starts[sizes == size]
            active_starts = np.concatenate([active_starts, new_starts])
            active_symbols = np.concatenate(
                [
                    active_symbols.reshape(-1, size),
                    symbols[new_starts[:, None] + np.arange(size)],
                ]
            )
            # A pair with no merge rule gets rank -1, which sorts last when viewed as unsigned.
            pairs = active_symbols.ravel() * self._id_count + np.roll(
                active_symbols.ravel(), -1
            )
            ranks = self._pairs.get_indexer(pairs).reshape(active_symbols.shape)
            ranks[:, -1] = -1
            best_positions = ranks.view(np.uint64).argmin(axis=1)
            best_ranks = ranks[np.arange(len(active_starts)), best_positions]

            output_indices = active_starts[best_ranks < 0, None] + np.arange(size)
            symbols[output_indices], is_token[output_indices] = (
                active_symbols[best_ranks < 0],
                True,
            )
            merge_rows = np.flatnonzero(best_ranks >= 0)
            active_starts = active_starts[merge_rows]
            active_symbols = active_symbols.take(merge_rows, axis=0).ravel()
            left_indices = (
                np.arange(len(active_starts)) * size + best_positions[merge_rows]
            )
            active_symbols[left_indices] = self._merged[best_ranks[merge_rows]]
            active_symbols = np.delete(active_symbols, left_indices + 1)

        offsets = np.searchsorted(
            np.flatnonzero(is_token), np.append(starts, len(symbols))
        )
        return slice_bytes(symbols[is_token].astype("<u4"), offsets * ID_BYTES)


def ids_to_bytes(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_level(text: str) -> str:
    """Convert text to its byte-level vocabulary representation, with one character per byte."""
    return text.encode().decode("latin-1").translate(_BYTE_CHARACTERS)


def slice_bytes(data: pa.Buffer | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _get_offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )


def _concat_segments(values: pa.Array, segment_offsets: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive ``segment_offsets`` into one value per segment."""
    return slice_bytes(values.buffers()[2], _get_offsets(values)[segment_offsets])


def _supports_word_level_encoding(config: dict) -> bool:
    model = config["model"]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRE_TOKENIZERS
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(
            _SPECIAL_TOKEN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    )
