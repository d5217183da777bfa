"""Packs tokenized documents into training sequences, splitting only those longer than a sequence (Ding et al., 2024)."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.llm import buffers
from giftloom.llm.bin_completion import solve_bin_packing
from giftloom.llm.tables import let, stored

ID_BYTES = 4

# Number of least-filled sequences per group that are pooled across groups and repacked.
LOOSE_SEQUENCES = 4

PLACEMENT_SCHEMA = (
    "slot long, length long, sequence_id long, offset long, loose boolean"
)


def cut(encoded: DataFrame, capacity: int) -> DataFrame:
    """Split each row's ``ids`` into pieces of ``capacity`` tokens, returning ``doc_id, piece, start, length, ids``.

    The first piece may be shorter. Null or empty ``ids`` produce no pieces. Duplicate rows and rows with a null
    ``doc_id`` are split like any other.
    """

    def split_ids(ids: Column) -> Column:
        n_tokens = (F.octet_length(ids) / ID_BYTES).cast("long")
        n_pieces = F.ceil(n_tokens / capacity).cast("int")

        def build_piece(index: Column) -> Column:
            end = n_tokens - (n_pieces - 1 - index) * capacity
            start = F.greatest(end - capacity, F.lit(0))
            token_ids = F.substring(
                ids,
                (start * ID_BYTES + 1).cast("int"),
                ((end - start) * ID_BYTES).cast("int"),
            )
            return F.struct(index, start, end - start, token_ids)

        return F.when(
            n_tokens > 0, F.transform(F.sequence(F.lit(0), n_pieces - 1), build_piece)
        )

    return encoded.select(
        "doc_id",
        F.inline(let(F.col("ids"), split_ids)).alias("piece", "start", "length", "ids"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_size: int = 32_768,
    steps_per_piece: int = 32,
) -> DataFrame:
    """Bin-pack ``pieces`` by ``length``, assigning each a ``sequence_id`` and ``offset`` with no gaps between pieces.

    Pieces are hash-partitioned into groups of about ``group_size``, so every group has the corpus's length
    distribution. Each group is packed by bin completion, which stops at a proven optimum or returns the best packing
    found within the ``steps_per_piece`` budget. The least-filled sequences are then repacked in progressively fewer
    groups. Only lengths are passed to the solver.

    Every row with a positive length is placed, including duplicates; a length above ``capacity`` is an error. Pieces
    of equal length are interchangeable. Other columns pass through unless an output column has the same name.
    """
    length = F.col("length").cast("long").alias("length")
    rows = pieces.filter(F.col("length") > 0).select(F.struct("*").alias("row"), length)
    rows = stored(rows.withColumn("slot", F.monotonically_increasing_id()), "pieces")

    def repack(group: pa.Table) -> pa.Table:
        return _repack_group(group, capacity, steps_per_piece)

    pending = rows.select(
        "slot",
        "length",
        F.col("slot").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    finalized, prev_n_groups = [], math.inf
    while (
        prev_n_groups > 1
        and (n_groups := max(1, math.ceil(pending.count() / group_size)))
        < prev_n_groups
    ):
        grouped = pending.withColumn(
            "group", F.pmod(F.xxhash64("sequence_id"), F.lit(n_groups))
        ).groupBy("group")
        packed = stored(grouped.applyInArrow(repack, PLACEMENT_SCHEMA), "places")
        finalized.append(packed.filter("NOT loose"))
        pending = packed.filter("loose")
        prev_n_groups = n_groups
    placements = reduce(DataFrame.unionByName, finalized, pending)
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return rows.join(placements, "slot").select(
        *passthrough_columns, "sequence_id", "offset"
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, doc_ids, lengths``: each sequence's token ids, and each piece's document and length."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
    ).alias("ids")
    metadata_columns = F.col("members.doc_id").alias("doc_ids"), F.col(
        "members.length"
    ).alias("lengths")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, *metadata_columns)
    )


def _repack_group(group: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Repack a group of whole sequences, keeping the current placements unless the result needs fewer sequences."""
    group = group.sort_by([("length", "ascending"), ("slot", "ascending")])
    piece_ids, lengths, sequence_ids, offsets = (
        group[name].to_numpy() for name in ("slot", "length", "sequence_id", "offset")
    )
    bins = solve_bin_packing(lengths.tolist(), capacity, steps_per_piece * len(lengths))
    if len(bins) < np.count_nonzero(offsets == 0):
        packed_lengths = np.concatenate(bins)
        bin_sizes = np.array([len(contents) for contents in bins])
        bin_starts = np.repeat(buffers.lengths_to_offsets(bin_sizes)[:-1], bin_sizes)
        # Assign the n-th shortest piece to the position of the n-th shortest length in the solution.
        positions = np.argsort(packed_lengths, kind="stable")
        starts = buffers.lengths_to_offsets(packed_lengths)
        sequence_ids = piece_ids[np.argsort(positions)][bin_starts[positions]]
        offsets = starts[positions] - starts[bin_starts[positions]]
    bin_indices = np.unique(sequence_ids, return_inverse=True)[1]
    needs_repack = np.isin(
        bin_indices,
        np.argsort(np.bincount(bin_indices, lengths), kind="stable")[:LOOSE_SEQUENCES],
    )
    return pa.table(
        {
            "slot": piece_ids,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "loose": needs_repack,
        }
    )
