"""Detect benchmark contamination in documents with a single Aho-Corasick scan of each text."""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tailback.functions.sql import literal, aliased_columns
from tailback.llm.joins import filter_by_ids
from tailback.llm.texts import split_batches, select_texts, to_utf8_bytes

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# Roughly 3 MB of benchmark text, which uses about 200 MB of memory per task.
MAX_AUTOMATON_BYTES = 8 * 2**20

# Words consist of ASCII letters, digits and any non-ASCII characters.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_HITS_TYPE = pa.list_(
    pa.struct({"word": pa.int32(), "start": pa.int32(), "stop": pa.int32()})
)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "n_words": pa.int64(),
        "hits": _HITS_TYPE,
        "items": pa.list_(pa.string()),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Find the benchmark items that each document overlaps with, and the matching spans.

    ``benchmark`` must have an ``item_id`` and the ``text_columns``, such as a question and an answer. Texts are
    compared word by word, with ASCII letters lowercased. A window is an n-gram of ``window_words`` words from an
    item's text, or the whole text if it is shorter. A document word is a hit if it is inside a matching window.

    Returns one row per row of ``documents``, including duplicates and null ids, with ``doc_id``, ``version``,
    ``n_words``, ``n_hit``, ``item_ids`` (distinct sorted strings), ``hit_spans`` (character offsets in the original
    text) and ``contaminated`` (true if there are hits and they cover at least ``min_hit_percent`` of the words).
    Null texts in either input have no words. An item with a null id produces hits but is not listed.

    The benchmark's size is checked before it is broadcast. If its anchors exceed ``max_automaton_bytes``, they are
    sharded into automata of about that size. Each shard runs its own scan, and the hits are merged.
    """
    anchors = _build_anchors(benchmark, text_columns, window_words)
    n_bytes = (
        anchors.selectExpr(
            "sum(octet_length(concat_ws(' ', before, anchor, after, item_id)))"
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / max_automaton_bytes)
    shard_id = pmod(xxhash64(*anchors.columns), n_shards)
    scanned, *other_scans = (
        _scan(select_texts(documents), anchors.where(shard_id == i))
        for i in range(n_shards)
    )
    if other_scans:
        scanned = _merge_hits(scanned, reduce(DataFrame.unionByName, other_scans))

    span_starts = (
        "filter(hits, (hit, at) -> NOT get(hits, at - 1).word <=> hit.word - 1)"
    )
    span_ends = "filter(hits, (hit, at) -> NOT get(hits, at + 1).word <=> hit.word + 1)"
    return scanned.select(
        "doc_id",
        "version",
        "n_words",
        *aliased_columns(
            n_hit="bigint(size(hits))",
            item_ids="sort_array(array_compact(items))",
            hit_spans=f"zip_with({span_starts}, {span_ends}, (head, tail) -> struct(head.start, tail.stop))",
            contaminated=f"size(hits) > 0 AND 100L * size(hits) >= {min_hit_percent} * n_words",
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving all columns unchanged."""
    return filter_by_ids(
        documents,
        find_contamination(documents, benchmark, **kwargs).where("contaminated"),
        "left_anti",
    )


def _build_anchors(
    benchmark: DataFrame, text_columns: Sequence[str], window_words: int
) -> DataFrame:
    """Split each item into half-window anchors, each with the context words that an enclosing window could cover.

    Every window contains a complete anchor, so the automaton stores each benchmark word once rather than once per
    window. Comparing the context around an anchor match then determines exactly which windows occur.
    """
    stride = (window_words + 1) // 2
    context_len = window_words - stride
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*text_columns)).alias("text")
    )
    lowered = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    items = texts.select(
        "item_id",
        *aliased_columns(
            words=f"regexp_extract_all({lowered}, {literal(_WORD.pattern)}, 0)"
        ),
    )
    anchors_expr = f"""transform(sequence(0, greatest(size(words) - {stride}, 0), {stride}), at -> named_struct(
        'before', array_join(slice(words, greatest(at - {context_len}, 0) + 1, least(at, {context_len})), ' '),
        'anchor', array_join(slice(words, at + 1, {stride}), ' '),
        'after', array_join(slice(words, at + {stride} + 1, {context_len}), ' '),
        'window_words', least(size(words), {window_words})))"""
    return (
        items.where("size(words) > 0")
        .selectExpr(f"inline({anchors_expr})", "item_id")
        .distinct()
    )


def _scan(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    broadcast_anchors = texts.sparkSession.sparkContext.broadcast(anchors.toArrow())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _build_automaton(broadcast_anchors.value)
        for batch in split_batches(batches):
            hit_columns = zip(
                *(_find_hits(text, automaton) for text in to_utf8_bytes(batch["text"])),
                strict=True,
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["version"], *map(list, hit_columns)],
                _SCAN_SCHEMA,
            )

    return texts.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))


def _build_automaton(anchors: pa.Table) -> ahocorasick.Automaton:
    contexts_by_anchor = defaultdict(lambda: defaultdict(list))
    for row in anchors.to_pylist():
        context = (row["before"].encode(), row["after"].encode(), row["window_words"])
        contexts_by_anchor[row["anchor"].encode()][context].append(row["item_id"])
    automaton = ahocorasick.Automaton()
    for anchor, items_by_context in contexts_by_anchor.items():
        automaton.add_word(
            _join_with_spaces(anchor.split()), (len(anchor.split()), items_by_context)
        )
    automaton.make_automaton()
    return automaton


def _find_hits(
    text: bytes, automaton: ahocorasick.Automaton
) -> tuple[int, list[tuple[int, int, int]], list[str | None]]:
    """Return the word count, each hit's word index and span in the original text, and the matching item ids."""
    words = text.translate(_NORMALIZATION_TABLE).split()
    normalized = _join_with_spaces(words)
    hit_indices = set()
    matched_ids = set()
    stop = 0
    prev_end = 0
    for end, (anchor_len, items_by_context) in (
        automaton.iter(normalized) if len(automaton) else ()
    ):
        stop = stop + normalized.count(" ", prev_end, end)
        prev_end = end
        start = stop - anchor_len
        for (before, after, window_words), item_ids in items_by_context.items():
            hit_start = start - _common_prefix_length(
                words[max(start - window_words, 0) : start][::-1], before.split()[::-1]
            )
            hit_stop = stop + _common_prefix_length(
                words[stop : stop + window_words], after.split()
            )
            if hit_stop - hit_start >= window_words:
                hit_indices.update(range(hit_start, hit_stop))
                matched_ids.update(item_ids)
    original_words = enumerate(_WORD.finditer(text.decode())) if hit_indices else ()
    return (
        len(words),
        [(idx, *word.span()) for idx, word in original_words if idx in hit_indices],
        list(matched_ids),
    )


def _join_with_spaces(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _common_prefix_length(words: list[bytes], expected: list[bytes]) -> int:
    pairs = enumerate(zip(words, expected, strict=False))
    return next(
        (idx for idx, (word, other) in pairs if word != other),
        min(len(words), len(expected)),
    )


def _merge_hits(scanned: DataFrame, other: DataFrame) -> DataFrame:
    other = other.where("size(hits) > 0").groupBy(
        *aliased_columns(more_id="doc_id", more_version="version")
    )
    other = other.agg(
        *aliased_columns(
            more_hits="flatten(collect_set(hits))",
            more_items="flatten(collect_set(items))",
        )
    )
    joined = scanned.join(
        other, expr("doc_id <=> more_id AND version = more_version"), "left"
    )
    merged = {
        name: f"coalesce(sort_array(array_union({name}, more_{name})), {name})"
        for name in ("hits", "items")
    }
    return joined.select("doc_id", "version", "n_words", *aliased_columns(**merged))
