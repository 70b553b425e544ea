"""Cut stretches of characters out of documents."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, array, arrow_udf, coalesce, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_type

from tailback.llm.texts import TEXT, VERSION, release_memory, temp_column_name

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_EDIT_TYPE = pa.struct({"text": pa.string(), "removed": _SPANS_TYPE})


def remove_spans(
    documents: DataFrame, spans: DataFrame, min_chars: int, whole_texts: bool = False
) -> DataFrame:
    """Remove each run of adjoining spans whose ``chars`` add up to at least ``min_chars``.

    With ``whole_texts``, a run that covers its whole text goes however short it is.

    A span names its document by ``doc_id`` and ``version`` and reaches from ``start`` to before ``stop``, in
    characters from 0. Spans may repeat but not overlap. A span that ends past its text counts on a line break
    that a last line lacks, and takes the one before it instead.

    Every row and column of ``documents`` stays. ``text`` is replaced, and ``removed_spans`` and ``removed_chars``
    are added in place of any columns of those names. Only texts that have spans pass through Python.
    """
    doc_id, version, found, edit = (temp_column_name() for _ in range(4))
    per_document = spans.groupBy(
        col("doc_id").alias(doc_id), col("version").alias(version)
    ).agg(expr("sort_array(collect_set(struct(start, stop, chars)))").alias(found))
    cut_all = partial(
        _remove_spans_from_batch, min_chars=min_chars, whole_texts=whole_texts
    )
    # A function marked as nondeterministic isn't repeated inside the filters that follow it.
    cut = arrow_udf(cut_all, from_arrow_type(_EDIT_TYPE)).asNondeterministic()
    removed = coalesce(col(edit)["removed"], array().cast(from_arrow_type(_SPANS_TYPE)))
    return (
        documents.join(
            per_document, expr(f"doc_id = {doc_id} AND {VERSION} = {version}"), "left"
        )
        .withColumn(edit, cut(expr(f"IF({found} IS NULL, NULL, {TEXT})"), found))
        .withColumns(
            {"text": coalesce(col(edit)["text"], "text"), "removed_spans": removed}
        )
        .withColumn(
            "removed_chars",
            aggregate(removed, lit(0).cast("long"), lambda n, s: n + s.stop - s.start),
        )
        .drop(doc_id, version, found, edit)
    )


def _remove_spans_from_batch(texts, spans, min_chars, whole_texts):
    release_memory()
    pairs = zip(texts, spans, strict=True)
    edits = (
        (
            _remove_spans_from_text(text.as_py(), found.as_py(), min_chars, whole_texts)
            if found.is_valid
            else None
        )
        for text, found in pairs
    )
    return pa.array(edits, _EDIT_TYPE, size=len(texts))


def _remove_spans_from_text(
    text: str, spans: list[dict], min_chars: int, whole_texts: bool
) -> dict:
    merged = []
    for span in spans:
        if merged and merged[-1]["stop"] == span["start"]:
            merged[-1].update(
                stop=span["stop"], chars=merged[-1]["chars"] + span["chars"]
            )
        else:
            merged.append(span)
    kept, removed, position = [], [], 0
    for span in merged:
        if span["chars"] >= min_chars or (
            whole_texts and span["start"] == 0 and span["stop"] >= len(text)
        ):
            start = max(span["start"] - (span["stop"] > len(text)), 0)
            stop = min(span["stop"], len(text))
            kept.append(text[position:start])
            removed.append({"start": start, "stop": stop})
            position = stop
    return {"text": "".join([*kept, text[position:]]), "removed": removed}
