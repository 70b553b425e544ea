"""Builders for small, synthetic test documents."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Synthetic edge cases that tend to break word, line or character splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "It's   THE dog's\tbone,\n\n isn't it?  We'll see 'em I'M  ",
    "Straße ÉCOLE İstanbul ΟΔΟΣ ǅ J̌ café naïve, Ñandú! ÿ.",
    "no break em\u0085next\x1cfile\x0bvertical\x00nul​zero",
    "漢字とかな" * 30,
    "👩‍👩‍👧 𝐀𝐁𝐂 ½ ٣٤ 12345.678 ՘a \U00011de0 1",
    "before<|endoftext|>after <|endoftext|><|startoftext|> <|ENDOFTEXT|> <|end",
    "x" * 3_000,
    "ab " * 400,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "version",
    "n",
    "score",
    "start",
    "line",
    "digest",
    "component",
    "original",
    "key",
    "size",
    "rank",
)


def words(num_words: int, seed: object) -> list[str]:
    """Generate random words, with almost no overlap between seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_cols))
    )
