"""Find credentials in texts: a broad pattern proposes candidates, and a random forest weeds out the false ones.

The scan is SQL from end to end, the forest included, so no text leaves the JVM.
"""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, expr, lit, xxhash64

from tailback.functions.sql import (
    array_of,
    with_pushdown_barrier,
    literal,
    aliased_columns,
    is_in,
)
from tailback.llm.sampling import sample_by_hash
from tailback.llm.texts import TEXT, VERSION
from tailback.workspace import checkpoint_dataframe, create_temp_folder

MAX_TRAINING_FINDINGS = 20_000
CONTEXT_CHARS = 48
DICTIONARY_WORDS = 2_000
CUE_WORDS = 200

# The body of a private key; a value after "=" or ":"; a long run of key characters that isn't just a word.
_PRIVATE_KEY_PATTERN = (
    r"(?<=PRIVATE KEY-----\r?\n)[A-Za-z0-9+/=\r\n]{39,}[A-Za-z0-9+/=]"
)
_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:] ?["']?)(?!/)[^\s"'`,;:=@]{6,}+=*"""
_LONG_TOKEN_PATTERN = r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++(?:\.[\w-]{8,}+){0,2}=*"
_CANDIDATE_PATTERN = literal(
    rf"(?<![A-Za-z0-9])(?:{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})"
)

_SHORTEST_WORD, _LONGEST_WORD = 3, 10
_MIN_CUE_FINDINGS = 10
# Pairs of neighbouring characters, each counted as a share of all pairs.
_TRANSITION_PATTERNS = {
    "lower_to_lower": "[a-z](?=[a-z])",
    "upper_to_upper": "[A-Z](?=[A-Z])",
    "digit_to_digit": "[0-9](?=[0-9])",
    "lower_to_upper": "[a-z](?=[A-Z])",
    "letter_and_digit": "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "hex_to_hex": "[0-9a-fA-F](?=[0-9a-fA-F])",
    "into_symbol": "[A-Za-z0-9](?=[^A-Za-z0-9])",
    "to_itself": r"(.)(?=\1)",
}


def _extract_words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '\\p{{L}}+', 0)"


# The words that speak for or against a candidate, by where they stand.
_CUES = {
    "words_before": f"slice(reverse({_extract_words('before')}), 1, 2)",
    "words_after": f"slice({_extract_words('after')}, 1, 2)",
    "path_words": _extract_words("path"),
    "opening": "array(left(value, 3))",
}


@dataclass(frozen=True)
class Vocabulary:
    """What the labelled findings taught about words: the commonest ones, and the log-odds of each cue word."""

    dictionary: list[str]
    cues: dict[str, dict[str, float]]

    def features(self) -> dict[str, str]:
        """SQL for each feature of a candidate's ``value``, ``before``, ``after`` and ``path``."""
        length = "greatest(length(value), 1)"
        features = {
            "value_length": f"double({length})",
            "dictionary_coverage": f"{self._covered()} / {length}",
        }
        features |= {
            name: f"regexp_count(value, {literal(pair)}) / {length}"
            for name, pair in _TRANSITION_PATTERNS.items()
        }
        for name, words in _CUES.items():
            odds = self.cues.get(name) or {"": 0.0}
            lookup = f"try_element_at(map_from_arrays({array_of(odds)}, {array_of(odds.values())}), word)"
            features[name] = (
                f"aggregate({words}, 0D, (total, word) -> total + coalesce({lookup}, 0D))"
            )
        return features

    def _covered(self) -> str:
        """How many characters of the value lie inside dictionary words."""
        is_word = is_in("left(ahead, n)", self.dictionary or [""])
        lengths = f"filter(sequence({_SHORTEST_WORD}, {_LONGEST_WORD}), n -> n <= length(ahead) AND {is_word})"
        aheads = (
            f"regexp_extract_all(lower(value), '(?s)(?=(.{{1,{_LONGEST_WORD}}}))', 1)"
        )
        return f"""aggregate(
            transform({aheads}, ahead -> coalesce(array_max({lengths}), 0)),
            named_struct('covered', 0, 'rest', 0),
            (so_far, word) -> named_struct(
                'covered', so_far.covered + int(greatest(so_far.rest, word) > 0),
                'rest', greatest(so_far.rest, word) - 1),
            so_far -> so_far.covered)"""


@dataclass(frozen=True)
class SecretFilter:
    """A fitted forest. Each of its ``trees`` is SQL over the vocabulary's features."""

    vocabulary: Vocabulary
    trees: list[str]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add a ``score`` to the rows of ``find_candidates``: the forest's probability of a real secret."""
        described = candidates.select(
            "*", with_pushdown_barrier(**self.vocabulary.features())
        )
        # Inside a higher-order function the trees are walked as they are, not compiled into one oversized method.
        mean = f"aggregate(array({', '.join(self.trees)}), 0D, (total, vote) -> total + vote) / {len(self.trees)}"
        return described.select(*candidates.columns, *aliased_columns(score=mean))


def find_candidates(
    documents: DataFrame, path: str | Column | None = None
) -> DataFrame:
    """Every stretch of a whole text that could be a secret. ``path`` is the column that says where a text is from.

    A candidate has its ``doc_id``, ``path``, ``start`` in characters from 0, ``value``, and the text ``before`` and
    ``after`` it as far as the neighbouring candidates. Null and empty texts have none. A null path is empty, and a
    null id is reported as such. Rows equal in id, path and text are reported once. Only candidates are shuffled.
    """
    where_from = lit("") if path is None else coalesce(path, lit(""))
    texts = documents.select(
        "doc_id", where_from.alias("path"), *aliased_columns(version=VERSION, text=TEXT)
    )
    found = texts.select(
        "*",
        with_pushdown_barrier(
            value=f"regexp_extract_all(text, {_CANDIDATE_PATTERN}, 0)"
        ),
    )
    found = found.filter("size(value) > 0").select(
        "*", with_pushdown_barrier(gap=f"split(text, {_CANDIDATE_PATTERN})")
    )
    neighbourhoods = f"""transform(value, (one, at) -> named_struct(
        'number', at, 'value', one, 'extent', length(gap[at]) + length(one),
        'before', right(gap[at], {CONTEXT_CHARS}), 'after', left(gap[at + 1], {CONTEXT_CHARS})))"""
    candidates = found.selectExpr(
        "doc_id", "path", "version", f"inline({neighbourhoods})"
    ).distinct()
    start = "sum(extent) OVER (PARTITION BY doc_id, path, version ORDER BY number) - length(value)"
    return candidates.select(
        "doc_id", "path", *aliased_columns(start=start), "value", "before", "after"
    )


def fit_secret_filter(
    findings: DataFrame,
    max_findings: int = MAX_TRAINING_FINDINGS,
    trees: int = 32,
    depth: int = 8,
    seed: int = 0,
) -> SecretFilter:
    """Learn from at most ``max_findings`` labelled findings, drawn by hash.

    A finding is a candidate's ``value``, ``before``, ``after`` and ``path`` with the verdict ``is_secret``. Null
    strings are empty, rows without a verdict are left out, and repeated rows count once. With no findings there is
    no ground to dismiss a candidate, and every one scores 1.
    """
    strings = {
        name: f"coalesce({name}, '')" for name in ("value", "before", "after", "path")
    }
    sample = (
        findings.filter("is_secret IS NOT NULL")
        .select(*aliased_columns(**strings, label="double(is_secret)"))
        .distinct()
    )
    sample = checkpoint_dataframe(
        sample_by_hash(
            checkpoint_dataframe(sample), max_findings, xxhash64(*sample.columns)
        )
    )
    total, secrets = sample.selectExpr("count(*)", "count_if(label = 1)").first()
    if secrets in (0, total):
        return SecretFilter(Vocabulary([], {}), [literal(float(secrets == total))])

    vocabulary = Vocabulary(
        _build_dictionary(sample), _compute_cue_log_odds(sample, secrets / total)
    )
    features = vocabulary.features()
    examples = sample.select(
        "label", array_to_vector(array(*map(expr, features.values()))).alias("features")
    )
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
        checkpoint_dataframe(examples)
    )
    folder = create_temp_folder(findings.sparkSession, "forest")
    forest.save(f"{folder}/model")
    nodes = defaultdict(dict)
    for tree, node in (
        findings.sparkSession.read.parquet(f"{folder}/model/data")
        .select("treeID", "nodeData")
        .collect()
    ):
        nodes[tree][node.id] = node
    return SecretFilter(
        vocabulary,
        [_tree_to_sql(nodes[tree], 0, list(features)) for tree in sorted(nodes)],
    )


def scan_secrets(
    documents: DataFrame,
    secret_filter: SecretFilter,
    path: str | Column | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """The rows of ``find_candidates`` with their ``score``, and ``is_secret`` where that is at least ``min_score``."""
    return secret_filter.score(find_candidates(documents, path)).withColumn(
        "is_secret", col("score") >= min_score
    )


def _build_dictionary(sample: DataFrame) -> list[str]:
    """The commonest words around the findings and inside the false ones."""
    words = sample.selectExpr(
        f"""explode({_extract_words("concat_ws(' ', before, IF(label = 0, value, ''), after)")}) word"""
    )
    counts = (
        words.filter(F.length("word").between(_SHORTEST_WORD, _LONGEST_WORD))
        .groupBy("word")
        .count()
    )
    return [
        row.word
        for row in counts.filter("count > 1")
        .orderBy(desc("count"), "word")
        .take(DICTIONARY_WORDS)
    ]


def _compute_cue_log_odds(
    sample: DataFrame, secret_share: float
) -> dict[str, dict[str, float]]:
    """How far each of the commonest cue words moves the log-odds of a secret, shrunk towards 0 for rare words."""
    places = ", ".join(f"'{name}', {words}" for name, words in _CUES.items())
    words = sample.selectExpr("label", f"explode(map({places})) AS (place, words)")
    share = f"(sum(label) + {literal(_MIN_CUE_FINDINGS * secret_share)}) / (count(*) + {_MIN_CUE_FINDINGS})"
    counts = words.selectExpr("label", "place", "explode(words) AS word").groupBy(
        "place", "word"
    )
    counts = counts.agg(*aliased_columns(n="count(*)", share=share)).filter(
        col("n") >= _MIN_CUE_FINDINGS
    )
    odds = f"ln(share / (1 - share) / {literal(secret_share / (1 - secret_share))})"
    rank = "row_number() OVER (PARTITION BY place ORDER BY n DESC, word)"
    cues = defaultdict(dict)
    for cue in (
        counts.select("place", "word", *aliased_columns(odds=odds, rank=rank))
        .filter(col("rank") <= CUE_WORDS)
        .collect()
    ):
        cues[cue.place][cue.word] = cue.odds
    return dict(cues)


def _tree_to_sql(nodes: dict[int, Row], at: int, features: list[str]) -> str:
    node = nodes[at]
    if node.leftChild < 0:
        return literal(node.impurityStats[1] / max(sum(node.impurityStats), 1))
    test = f"{features[node.split.featureIndex]} <= {literal(node.split.leftCategoriesOrThreshold[0])}"
    return f"IF({test}, {_tree_to_sql(nodes, node.leftChild, features)}, {_tree_to_sql(nodes, node.rightChild, features)})"
