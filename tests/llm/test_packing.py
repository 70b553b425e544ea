"""Tests for sequence packing: token ids round-trip exactly and the sequence count is close to the minimum."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tailback.llm import queries
from tailback.llm.cutting_stock import plan_bins, solve_lp_relaxation
from tailback.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tailback.llm.tokenizing import ids_to_bytes
from tests.building import read_rows
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.building import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def encode(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def validate_and_get_sequence_lengths(pieces: list[dict]) -> dict[int, int]:
    """Assert that each sequence's pieces are contiguous and return the lengths by sequence id."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sequence_lengths


def test_packs_every_token_exactly_once_with_low_padding(spark, corpus_dir, encode):
    ids_by_doc = {
        row["doc_id"]: encode(row["text"]) for row in read_rows(corpus_dir, "documents")
    }
    pieces = collect_dicts(queries.packed_sequences(spark, corpus_dir))
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = ids_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            ids_to_bytes(token_ids[start : start + piece["length"]])
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    sequence_lengths = validate_and_get_sequence_lengths(pieces)
    assert max(sequence_lengths.values()) <= 2048 and len(
        sequence_lengths
    ) <= math.ceil(1.02 * packed_counts.total() / 2048)


def test_sequences_round_trip_every_row_with_many_duplicates(
    spark, tokenizer_dir, encode
):
    rows = [
        (1, generate_text(3_000, "long")),
        (None, "no id"),
        (2, None),
        *[(3, "the same short text")] * 300,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    pieces_df = tokenize_into_pieces(
        docs_df, tokenizer_dir / queries.PACKING_TOKENIZER, 50, 1
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS size", "'old' AS offset"),
        50,
        size_classes=16,
    ).cache()
    packed_pieces = collect_dicts(packed_df)
    sequences = dict(
        collect_sorted_tuples(
            assemble_sequences(packed_df, 50, pad_id=7), "sequence_id", "ids"
        )
    )
    packed_df.unpersist()

    for sequence_id, length in validate_and_get_sequence_lengths(packed_pieces).items():
        assert sequences[sequence_id][4 * length :] == ids_to_bytes(
            [7] * (50 - length) * (length.bit_count() > 1)
        )
        assert length <= 50
    restored = defaultdict(bytes)
    for piece in sorted(packed_pieces, key=lambda piece: piece["start"]):
        restored[piece["doc_id"]] += sequences[piece["sequence_id"]][
            4 * piece["offset"] :
        ][: 4 * piece["length"]]
    assert restored == {
        doc_id: ids_to_bytes(encode(text)) * copies
        for (doc_id, text), copies in Counter(rows).items()
    }
    assert {piece["size"] for piece in packed_pieces} == {"mine"}


def test_linear_program_beats_first_fit_decreasing():
    # First-fit decreasing pairs the 4s and packs the 3s separately, using 1,167 bins.
    assert plan_bins({4: 1_000, 3: 2_000}, 10) == {((3, 2), (4, 1)): 1_000}


def test_lp_relaxation_reaches_known_optimum():
    # Worked example from Chvátal, "Linear Programming", chapter 13.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, amounts = solve_lp_relaxation(sizes, demand, 100)
    assert amounts.sum() == pytest.approx(
        452.25
    ) and amounts @ patterns == pytest.approx(demand)


@pytest.mark.parametrize("most", [1, 30, 10**10])
def test_plan_meets_demand_exactly_with_near_optimal_bin_count(most):
    rng = random.Random(most)
    demand = {
        size: math.ceil(rng.randint(1, most) * 8 / size)
        for size in rng.sample(range(1, 161), 120)
    }
    plan = plan_bins(demand, 256)
    packed_counts = Counter()
    for pattern, num_bins in plan.items():
        assert sum(size * num_items for size, num_items in pattern) <= 256
        packed_counts.update(
            {size: num_items * num_bins for size, num_items in pattern}
        )
    assert packed_counts == demand
    assert (
        sum(plan.values())
        <= 1.001 * sum(size * count for size, count in demand.items()) / 256 + 3
    )


def test_empty_input_returns_empty_output(spark):
    assert pack_pieces(
        queries.build_training_pieces(documents(spark, [])), 2048
    ).isEmpty()
