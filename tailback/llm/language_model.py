"""Score texts by context-tree weighting over bytes, beside a smoothed unigram model over words.

Each byte is coded as eight binary decisions. A decision has a tree of contexts: no byte before it, the last one,
the last two and so on. Every node estimates the decision by Krichevsky and Trofimov's rule, and is weighted
against its children by how well each explains the training texts. See Willems, Shtarkov and Tjalkens, "The
Context-Tree Weighting Method: Basic Properties", 1995.

Those weights depend on counts alone, not on the order of the texts. So the trees are built by aggregations, one
depth at a time, and stay in the cluster. No node has more than 256 children, so none of these keys can be hot.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tailback.functions.sql import literal, aliased_columns
from tailback.llm.tallies import (
    MAX_BROADCAST_BYTES,
    KeyExtractor,
    count_keys,
    sum_over_keys,
)
from tailback.llm.texts import split_words, select_texts, to_utf8_bytes
from tailback.workspace import materialize_as_parquet

DEFAULT_DEPTH = 4
MAX_DEPTH = 6

# No UTF-8 text holds this byte. It fills the context before a text, and is coded once as the text's end.
_BOUNDARY = b"\xff"
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()
_WORD_KEYS = KeyExtractor(split_words, "string")


def score_documents(
    documents: DataFrame,
    held_out: str = "false",
    depth: int = DEFAULT_DEPTH,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Learn from the whole texts that aren't ``held_out``, a SQL condition on ``doc_id``, and score all texts.

    Returns ``doc_id``, ``held_out`` and

    - ``n_tokens``: the words, as ``split_words`` finds them, and one end token; ``n_known``: those seen in training;
    - ``train_tokens`` and ``base_score``: the unigram model's size, and its log10 probability of the tokens when
      half a count is added to each known token and to one for all unknown ones;
    - ``score``: the log10 probability of the same tokens, spelt as the words' bytes with one space between them and
      then the end, under contexts of up to ``depth`` bytes;
    - ``bits_per_byte``: the same as a code length, the end counting as a byte.

    A null text is empty, and so is just its end. Rows equal in id and text all count in training and are reported
    once. A null id is an id like any other; a row for which ``held_out`` is null is held out. With nothing to
    learn from, every byte takes 8 bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must lie between 0 and {MAX_DEPTH}")
    is_held_out = expr(f"coalesce({held_out}, true)")
    texts = select_texts(documents).withColumn("held_out", is_held_out)

    words = count_keys(texts, _WORD_KEYS)
    ends = texts.filter("NOT held_out").count()
    seen_words, distinct_words = words.selectExpr(
        "coalesce(sum(seen), 0)", "count_if(seen > 0)"
    ).first()
    train_tokens = seen_words + ends
    vocabulary = distinct_words + (ends > 0)
    per_word = words.select(
        "key",
        "uses",
        *aliased_columns(
            words="1D", known="double(seen > 0)", weight="log10(seen + 0.5D)"
        ),
    )

    byte_grams = KeyExtractor(partial(split_byte_grams, depth=depth), "bigint")
    per_gram = materialize_as_parquet(
        ngram_code_lengths(count_keys(texts, byte_grams), depth)
    ).withColumn("symbols", lit(1.0))

    by_words = sum_over_keys(texts, _WORD_KEYS, per_word, max_broadcast_bytes)
    by_bytes = sum_over_keys(texts, byte_grams, per_gram, max_broadcast_bytes)
    sums = by_words.unionByName(by_bytes, allowMissingColumns=True).groupBy(
        "doc_id", "version", "held_out"
    )
    sums = sums.agg(
        *(
            F.sum(name).alias(name)
            for name in ("words", "known", "weight", "bits", "symbols")
        )
    )
    end_weight = math.log10(ends + 0.5)
    all_weight = math.log10(train_tokens + 0.5 * (vocabulary + 1))
    return sums.select(
        "doc_id",
        "held_out",
        *aliased_columns(
            n_tokens="bigint(words) + 1",
            n_known=f"bigint(known) + {int(ends > 0)}",
            train_tokens=f"{train_tokens}L",
            base_score=f"weight + {literal(end_weight)} - (words + 1) * {literal(all_weight)}",
            score="-bits * log10(2D)",
            bits_per_byte="bits / symbols",
        ),
    )


def split_byte_grams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Every byte of each text's words and spaces, and its end, behind the ``depth`` bytes before it, as one integer."""
    grams = [np.zeros(0, np.int64)]
    for text in to_utf8_bytes(texts):
        spaced = text.translate(_NORMALIZATION_TABLE).strip()
        framed = (
            _BOUNDARY * 7
            + (b" ".join(spaced.split()) if b"  " in spaced else spaced)
            + _BOUNDARY
        )
        grams.append(
            np.ndarray(len(framed) - 7, ">i8", framed, strides=1) & _context_mask(depth)
        )
    return pa.array(np.concatenate(grams)), np.array(
        [len(part) for part in grams[1:]], np.int64
    )


def ngram_code_lengths(grams: DataFrame, depth: int) -> DataFrame:
    """For each counted gram ``key``, its ``uses`` and the ``bits`` that its last byte takes after the others.

    A node is numbered like a gram, with the decisions made so far, behind a leading 1, in place of the last byte.
    """
    # A key that can't be null spares the joins their null filters, which would keep shuffles from being reused.
    decisions = grams.selectExpr(
        "coalesce(key, 0) AS key", "uses", "seen", "explode(sequence(0, 7)) AS bit_no"
    ).select(
        "key",
        "uses",
        "seen",
        *aliased_columns(
            node="(key & -256) | shiftright(256 | (key & 255), bit_no + 1)",
            bit="shiftright(key, bit_no) & 1",
        ),
    )
    below = decisions.select(
        "node",
        *aliased_columns(zeros="seen * (1 - bit)", ones="seen * bit", weighted="0D"),
    )
    levels = []
    for level in range(depth, -1, -1):
        below = _compute_node_weights(below, level, is_leaf=level == depth)
        levels.append(
            below.select(
                "node",
                "trust",
                *aliased_columns(estimate="(ones + 0.5D) / (zeros + ones + 1)"),
            )
        )

    mixed = levels.pop().select(
        "node", *aliased_columns(chance="trust * estimate", left_over="1 - trust")
    )
    for level in range(depth):
        children = levels.pop().withColumn(
            "parent", col("node").bitwiseAND(_context_mask(level))
        )
        mixed = children.join(
            mixed.withColumnRenamed("node", "parent"), "parent"
        ).select(
            "node",
            *aliased_columns(
                chance="chance + left_over * trust * estimate",
                left_over="left_over * (1 - trust)",
            ),
        )
    coded = decisions.join(mixed, "node").groupBy("key", "uses")
    return coded.agg(
        *aliased_columns(bits="-sum(log2(IF(bit = 1, chance, 1 - chance)))")
    )


def _compute_node_weights(below: DataFrame, level: int, is_leaf: bool) -> DataFrame:
    """The nodes with ``level`` bytes of context.

    ``weighted`` is the log of the mean of a node's own probability of its bits and that of its children together.
    ``trust`` is the node's own share of that mean, and so the weight of its estimate of the next bit.
    """
    nodes = below.groupBy(col("node").bitwiseAND(_context_mask(level)).alias("node"))
    nodes = nodes.agg(
        *aliased_columns(zeros="sum(zeros)", ones="sum(ones)", children="sum(weighted)")
    )
    own = f"{_log_gamma('zeros + 0.5D')} + {_log_gamma('ones + 0.5D')} - {_log_gamma('zeros + ones + 1D')} - ln(pi())"
    nodes = nodes.withColumn("own", expr(own))
    if is_leaf:
        return nodes.select("*", *aliased_columns(weighted="own", trust="1D"))
    weighted = "greatest(own, children) + log1p(exp(-abs(own - children))) - ln(2D)"
    return nodes.select(
        "*", *aliased_columns(weighted=weighted, trust="1 / (1 + exp(children - own))")
    )


def _log_gamma(x: str) -> str:
    """Stirling's series, taken four steps further up, where it is good to eight decimals."""
    y = f"({x} + 4)"
    series = f"(1 / 12D - (1 / 360D - 1 / (1260 * {y} * {y})) / ({y} * {y})) / {y}"
    steps = f"({y} - 1) * ({y} - 2) * ({y} - 3) * ({y} - 4)"
    return f"(({y} - 0.5D) * ln({y}) - {y} + ln(2 * pi()) / 2 + {series} - ln({steps}))"


def _context_mask(context_bytes: int) -> int:
    return 256 ** (context_bytes + 1) - 1
