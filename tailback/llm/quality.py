"""Score text quality with an additive model over character, word, line and repetition features."""

import math
import string
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, xxhash64

from tailback.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from tailback.llm.sampling import sample_by_hash
from tailback.llm.texts import TEXT, release_memory, select_texts

MAX_TRAINING_ROWS = 50_000

_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "lower_case_share": string.ascii_lowercase,
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "white_space_share": string.whitespace,
    "punctuation_share": _PUNCTUATION,
    "exclamation_share": "!?",
    "symbol_share": "".join(
        char for char in string.punctuation if char not in f"{_PUNCTUATION}!?"
    ),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    float,
)

FEATURES = (
    *_CHARACTER_CLASSES,
    "byte_entropy",
    "compressed_share",
    "log_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "plain_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "repeated_trigram_share",
    "log_words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted text quality model. Its terms refer to features by their index in ``FEATURES``."""

    model: AdditiveModel

    def score(self) -> Column:
        """Return a column with the probability that a row's full ``text`` is of good quality.

        The score depends only on the text, so identical texts get the same score. Null, empty and blank texts
        are scored as an all-zero feature vector.
        """

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.model.probabilities(extract_text_features(texts)))

        return quality_score(expr(TEXT))

    def accepted(self, documents: DataFrame, min_score: float) -> DataFrame:
        """Return the documents that score at least ``min_score``, with columns unchanged and without a shuffle."""
        return documents.filter(self.score() >= min_score)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> QualityClassifier:
    """Train on ``labels.quality`` (0 or 1, keyed by ``doc_id``) using at most ``max_training_rows`` hash-sampled rows.

    Null labels and labels without a matching document are ignored. Duplicate rows count once, and a document with
    both labels is an example of both classes. If there are no labelled documents, every text scores 0.5.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select("doc_id", "quality")
        .distinct()
    )
    sample = sample_by_hash(
        valid_labels, max_training_rows, xxhash64("doc_id", "quality")
    )

    @arrow_udf("binary")
    def extract_feature_bytes(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in extract_text_features(texts)], pa.binary()
        )

    labelled = select_texts(documents).join(broadcast(sample), "doc_id")
    examples = labelled.select(
        "doc_id", "quality", extract_feature_bytes("text").alias("features")
    ).distinct()
    training_data = (
        examples.orderBy(xxhash64("doc_id"), "quality", "features")
        .limit(max_training_rows)
        .toArrow()
    )
    features = np.frombuffer(b"".join(training_data["features"].to_pylist())).reshape(
        -1, len(FEATURES)
    )
    return QualityClassifier(
        fit_additive_model(
            np.asfortranarray(features), training_data["quality"].to_numpy(), boosting
        )
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text."""
    release_memory()
    feature_rows = (
        _compute_feature_row(text.as_py()) for text in texts.cast(pa.binary())
    )
    return np.fromiter(feature_rows, np.dtype((float, len(FEATURES))), len(texts))


def _compute_feature_row(text: bytes) -> list[float]:
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    word_lengths = np.fromiter(map(len, words), float, len(words))
    word_counts = Counter(words)
    n_trigrams = max(len(words) - 2, 0)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    return [
        *(_BYTE_CLASS_MATRIX * byte_freqs).sum(axis=1),
        -(nonzero_freqs * np.log2(nonzero_freqs)).sum(),
        min(len(zlib.compress(text, 1)) / len(text), 1),
        math.log1p(len(words)),
        word_lengths.mean(),
        word_lengths.std(),
        ((word_lengths == 2) | (word_lengths == 3)).mean(),
        sum(map(bytes.isalpha, words)) / len(words),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        (n_trigrams - len(set(zip(words, words[1:], words[2:], strict=False))))
        / max(n_trigrams, 1),
        math.log1p(len(words) / len(lines)),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in b'.?!"' for line in lines) / len(lines),
    ]
