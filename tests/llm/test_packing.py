"""Test sequence packing against a greedy reference implementation and for lossless round trips."""

import random
import statistics
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from playtally.llm.packing import Packer, pack, build_sequences
from playtally.llm.tokenizing import vocabulary_path
from tests.llm.samples import deduplicate_by_id, make_df, edge_case_rows, generate_text


def generate_lengths(seed: int) -> list[int]:
    rng = random.Random(seed)
    return sorted(
        (min(1024, 1 + int(rng.expovariate(1 / 150))) for _ in range(600)), reverse=True
    )


@pytest.mark.parametrize("seed", range(4))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(seed):
    packer, lengths = Packer(), generate_lengths(seed)
    num_sequences = -(-sum(lengths) // 1024)
    token_counts = [0] * num_sequences
    costs = [0.0] * num_sequences
    expected = []
    for piece_index, length in enumerate(lengths):
        candidates = [
            seq_id
            for seq_id in range(num_sequences)
            if token_counts[seq_id] + length <= 1024
        ]
        if candidates:
            target = min(candidates, key=costs.__getitem__)
            expected.append((piece_index, 0, length, target, token_counts[target]))
            token_counts[target] += length
            costs[target] += packer.cost(length)
    assert packer.assign(lengths)[: len(expected)] == expected


def test_balances_costs_better_than_first_fit():
    packer = Packer(quadratic=1 / 256)
    lengths = generate_lengths(9)
    balanced_costs = defaultdict(float)
    for _, _, length, seq_id, _ in packer.assign(lengths):
        balanced_costs[seq_id] += packer.cost(length)
    bins = [[] for _ in lengths]
    for length in lengths:
        next(bin_items for bin_items in bins if sum(bin_items) + length <= 1024).append(
            length
        )
    first_fit_costs = [
        sum(map(packer.cost, bin_items)) for bin_items in bins if bin_items
    ]
    assert statistics.pstdev(balanced_costs.values()) < 0.8 * statistics.pstdev(
        first_fit_costs
    )


def test_splits_pieces_that_do_not_fit_instead_of_padding():
    assignments = Packer().assign([600] * 100)
    assert len({seq_id for *_, seq_id, _ in assignments}) == -(-60_000 // 1024)


ROWS = [
    (doc_id, generate_text(doc_id, doc_id * 7 % 200)) for doc_id in range(200)
] + edge_case_rows()


def packed(spark, documents):
    return pack(
        documents, vocabulary_path("byte_bpe_50k.json"), 0, Packer(256), 100_000
    )


def test_each_token_is_packed_once_and_sequences_are_contiguous(spark):
    pieces = packed(spark, make_df(spark, ROWS)).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in deduplicate_by_id(ROWS).items()
    }
    reconstructed = defaultdict(list)
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(reconstructed[piece.doc_id])
            and piece.length == len(piece.ids) > 0
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == expected
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= 256
    assert sum(token_counts.values()) > 0.99 * 256 * len(token_counts)


def test_packing_is_independent_of_input_partitioning(spark):
    documents = make_df(spark, ROWS)
    repartitioned_df = documents.repartition(5)
    assert sorted(packed(spark, documents).collect()) == sorted(
        packed(spark, repartitioned_df).collect()
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces = spark.createDataFrame(
        [(1, 2, 1, [7], 1.0), (1, 0, 2, [5, 6], 2.0), (2, 0, 4, [1, 2, 3, 4], 4.0)],
        "sequence_id long, offset long, length long, ids array<int>, cost double",
    )
    assert sorted(
        map(tuple, build_sequences(pieces, pad_id=9, capacity=8).collect())
    ) == [
        (1, [5, 6, 7, 9, 9, 9, 9, 9], [2, 1], 3.0),
        (2, [1, 2, 3, 4], [4], 4.0),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert packed(spark, make_df(spark, [])).collect() == []
