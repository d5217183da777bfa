import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from giftloom.llm import byte_pairs, packing, queries
from giftloom.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_packing,
    lower_bound,
)
from giftloom.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def optimal_bin_count(lengths, capacity):
    @cache
    def solve(remaining):
        if not remaining:
            return 1, 0
        candidates = [
            (*solve(remaining[:i] + remaining[i + 1 :]), length)
            for i, length in enumerate(remaining)
        ]
        return min(
            (
                (num_bins, load + length)
                if load + length <= capacity
                else (num_bins + 1, length)
            )
            for num_bins, load, length in candidates
        )

    return solve(tuple(sorted(lengths)))[0]


def count_sequence_tokens(packed_pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return list(token_counts.values())


def test_bin_completion_finds_optimum_where_best_fit_does_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(300):
        capacity = rng.choice([12, 31, 100])
        lengths = rng.choices(
            range(
                capacity // rng.choice([5, 12]), capacity // rng.choice([1, 2, 2]) + 1
            ),
            k=10,
        )
        bins = solve_bin_packing(lengths, capacity, max_steps=10**6)
        assert (
            sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= capacity
        )
        assert (
            lower_bound(lengths, capacity)
            <= len(bins)
            == optimal_bin_count(lengths, capacity)
        )
        num_improved += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert num_improved > 3


@pytest.mark.parametrize("max_steps", [0, 500, 100_000])
def test_packs_all_items_when_step_limit_is_reached(max_steps):
    lengths = random.Random(1).choices(range(400, 1000), k=3000)
    bins = solve_bin_packing(lengths, 2048, max_steps)
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_decreasing(lengths, 2048)) - (max_steps > 500) * 10


def test_rejects_lengths_exceeding_capacity():
    with pytest.raises(ValueError):
        solve_bin_packing([3, 11], 10, 100)


def test_repacks_underfilled_sequences_across_groups(spark):
    lengths = random.Random(2).choices(range(1, 40), k=2000)
    pieces = create_local_df(
        spark,
        [(7, length) for length in [*lengths, None, 0]],
        "doc_id long, length int",
    )
    packed_pieces = packing.pack_pieces(
        with_conflicting_columns(pieces, "slot", "row", "offset"), 100, group_size=200
    ).collect()
    token_counts = count_sequence_tokens(packed_pieces)
    assert (
        sum(token_counts) == sum(lengths)
        and max(token_counts) <= 100
        and len(token_counts) == -(-sum(lengths) // 100)
    )
    assert {(piece.slot, piece.row) for piece in packed_pieces} == {("extra", "extra")}


def test_packing_plan_matches_reference_tokenizer_for_edge_case_and_long_texts(spark):
    rng = random.Random(3)
    fragments = [*"  \n\t  　aéà'1.中", "'s", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(500)),
    ]
    texts += [" ".join(generate_random_words(rng, 30_000)), " a" * 2047, " a" * 2048]
    rows = [*enumerate(texts), (None, "no id"), (5, "one")]
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_PAIR_MODEL)
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(ids), 0, -2048))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(ids[start:end].tobytes()),
            ] += 1
    packed_pieces = queries.packing_plan(
        with_conflicting_columns(make_documents_df(spark, rows), "ids", "length")
    ).collect()
    assert Counter(piece[:5] for piece in packed_pieces) == expected
    assert max(count_sequence_tokens(packed_pieces)) == 2048


def test_sequences_concatenate_piece_token_ids(spark):
    rows = [(1, b"aaaabbbbccccdddd"), (2, b"eeeeffff"), (3, None), (4, b"")]
    packed = packing.pack_pieces(
        packing.cut(create_local_df(spark, rows, "doc_id long, ids binary"), 3), 3
    )
    actual = collect_sorted_rows(packing.build_sequences(packed).drop("sequence_id"))
    assert actual == [(b"bbbbccccdddd", [1], [3]), (b"eeeeffffaaaa", [2, 1], [2, 1])]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(queries.packing_plan(make_documents_df(spark, []))) == []


def test_rejects_tokenizer_with_normalizer(spark):
    with pytest.raises(ValueError):
        byte_pairs.encode(
            make_documents_df(spark, []),
            queries.resolve_tokenizer_path("word_bpe_49k.json"),
            0,
        )
