"""Tokenizes a corpus using a lookup table of its distinct chunks, so that each chunk is segmented only once.

1. Documents are batched into dictionary-encoded blocks, which store their distinct chunks and an index per position.
2. The distinct chunks of all blocks are hash-partitioned into buckets. Each bucket sums their counts, segments each
   chunk once, and responds to every requesting block. Even the most frequent word is sent only once per block.
3. The responses are cogrouped with their block, where the dictionary indices restore the token ids to text order.

Rows hold whole compressed arrays, so the three shuffles combined move fewer bytes than the raw text.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.llm import buffers
from giftloom.models.arrays import column

BLOCK_BYTES = 16 * 2**20
CHUNKS_PER_CALL = 2**13

# More buckets would leave too few chunks in each request. A bucket holds only its share of the distinct chunks.
MAX_BUCKETS = 4096

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

BLOCK_SCHEMA = "block binary, doc_ids array<long>, positions binary, chunks binary"
REQUEST_SCHEMA = "bucket int, block binary, chunks binary"
RESPONSE_SCHEMA = "bucket int, block binary, pieces binary, vocabulary long"

# Returns the chunks of all texts in order, and the number of chunks per text.
Splitter = Callable[[pa.Array], tuple[pa.BinaryArray, np.ndarray]]
# Returns the token ids of each chunk.
Segmenter = Callable[[list[str]], list[list[int]]]


class TokenizedBlock(NamedTuple):
    """A batch of tokenized documents.

    ``ids`` holds each document's token ids as little-endian unsigned 32-bit integers. ``counts[slots]`` is the corpus
    frequency of every chunk in text order, and ``n_chunks`` is the number of chunks per text. Summed over all blocks,
    ``vocabulary`` is the number of distinct chunks that were counted.
    """

    doc_ids: pa.Array
    counted: np.ndarray
    ids: pa.BinaryArray
    n_chunks: np.ndarray
    slots: np.ndarray
    counts: np.ndarray
    vocabulary: int


class TokenizerConfig(NamedTuple):
    """The functions that split and segment text, and the token ids prepended and appended to every text."""

    split: Splitter
    segment: Segmenter
    before: tuple[int, ...] = ()
    after: tuple[int, ...] = ()


def map_tokenized(
    texts: DataFrame,
    config: TokenizerConfig,
    func: Callable[[TokenizedBlock], pa.Table],
    schema: str,
    counted: Column | bool = False,
) -> DataFrame:
    """Tokenize ``texts`` and apply ``func`` to each block. Corpus counts include only rows where ``counted`` is true."""
    buckets = min(
        MAX_BUCKETS, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # Sort so that a retried task builds the same blocks.
    sorted_texts = texts.select(
        "doc_id", "text", F.lit(counted).alias("counted")
    ).sortWithinPartitions("doc_id", "text")
    # Both consumers of the blocks reuse this shuffle.
    blocks = sorted_texts.mapInArrow(
        lambda batches: _blocks(batches, config.split), BLOCK_SCHEMA
    ).repartition("block")
    requests = blocks.mapInArrow(
        lambda batches: _build_requests(batches, buckets), REQUEST_SCHEMA
    ).repartition(buckets, "bucket")
    # Each bucket streams its requests twice: first to build its lookup table, then to generate the responses.
    two_pass_requests = requests.withColumn(
        "answering", F.explode(F.lit([False, True]))
    )
    responses = two_pass_requests.sortWithinPartitions(
        "bucket", "answering", "block"
    ).mapInArrow(
        lambda batches: _build_responses(batches, config.segment), RESPONSE_SCHEMA
    )

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(
            _assemble_block(block, block_responses.sort_by("bucket"), buckets, config)
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def split_before_spaces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts before each space that is known not to follow whitespace. Chunks keep their leading spaces."""
    data, offsets = buffers.to_bytes(texts)
    spaces = np.flatnonzero(data == 32)
    prev_byte = data[spaces - 1]
    second_prev_byte = data.take(spaces - 2, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (prev_byte > 32) & (
        (prev_byte < 128) | ~np.isin(second_prev_byte, WIDE_SPACE_BYTES)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return buffers.from_bytes(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], split: Splitter
) -> Iterator[pa.RecordBatch]:
    for block_index, rows in enumerate(
        buffers.split_batches_by_size(batches, "text", BLOCK_BYTES)
    ):
        yield _build_block(
            rows, split, seed=TaskContext.get().partitionId() << 32 | block_index
        )


def _build_block(rows: pa.RecordBatch, split: Splitter, seed: int) -> pa.RecordBatch:
    chunks, n_chunks = split(rows["text"])
    chunks = chunks.dictionary_encode()
    chunk_indices = chunks.indices.to_numpy()
    counted = np.array(rows["counted"])
    counts = np.bincount(
        chunk_indices[np.repeat(counted, n_chunks)], minlength=len(chunks.dictionary)
    )
    compressed_chunks = _compress_chunks(chunks.dictionary, counts)
    return pa.record_batch(
        {
            "block": [xxhash.xxh3_128_digest(compressed_chunks, seed)],
            "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
            "positions": [
                buffers.compress(counted.view(np.uint8), n_chunks, chunk_indices)
            ],
            "chunks": [compressed_chunks],
        }
    )


def _compress_chunks(chunks: pa.BinaryArray, counts: np.ndarray) -> bytes:
    data, offsets = buffers.to_bytes(chunks)
    return buffers.compress(data, np.diff(offsets), counts)


def _decompress_chunks(blob: bytes) -> pa.RecordBatch:
    data, lengths, counts = buffers.decompress(blob)
    chunks = buffers.from_bytes(data, buffers.lengths_to_offsets(lengths))
    return pa.record_batch({"chunk": chunks, "count": counts.astype(np.int64)})


def _assign_buckets(chunks: pa.BinaryArray, buckets: int) -> np.ndarray:
    data, offsets = buffers.to_bytes(chunks)
    return (buffers.hash_spans(data, offsets[:-1], np.diff(offsets)) % buckets).astype(
        np.uint16
    )


def _build_requests(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, blob in zip(batch["block"], batch["chunks"]):
            entries = _decompress_chunks(blob.as_py())
            bucket_ids = _assign_buckets(entries["chunk"], buckets)
            entries = entries.take(np.argsort(bucket_ids, kind="stable"))
            target_buckets, sizes = np.unique(bucket_ids, return_counts=True)
            parts = map(entries.slice, buffers.lengths_to_offsets(sizes), sizes)
            blobs = pa.array(
                [
                    _compress_chunks(part["chunk"], part["count"].to_numpy())
                    for part in parts
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "bucket": target_buckets.astype(np.int32),
                    "block": pa.repeat(block, len(target_buckets)),
                    "chunks": blobs,
                }
            )


def _split_at_group_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` wherever the bucket or the pass (``answering``) changes."""
    for batch in batches:
        keys = 2 * np.array(batch["bucket"]) + np.array(batch["answering"])
        yield from map(
            batch.slice, *np.unique(keys, return_index=True, return_counts=True)[1:]
        )


def _build_responses(
    batches: Iterator[pa.RecordBatch], segment: Segmenter
) -> Iterator[pa.RecordBatch]:
    for _, bucket_batches in groupby(
        _split_at_group_boundaries(batches),
        lambda requests: requests["bucket"][0].as_py(),
    ):
        table = pa.schema({"chunk": pa.binary(), "count": pa.int64()}).empty_table()
        token_ids = None
        for requests in bucket_batches:
            requested_chunks = [
                _decompress_chunks(blob) for blob in requests["chunks"].to_pylist()
            ]
            if not requests["answering"][0].as_py():
                groups = pa.Table.from_batches(
                    [*table.to_batches(), *requested_chunks]
                ).group_by("chunk", use_threads=False)
                table = groups.aggregate([("count", "sum")]).rename_columns(
                    {"count_sum": "count"}
                )
                continue
            vocab_sizes = np.zeros(len(requests), np.int64)
            if token_ids is None:
                token_ids = _segment_chunks(column(table, "chunk"), segment)
                vocab_sizes[0] = np.count_nonzero(table["count"])
            responses = requests.select(["bucket", "block"]).append_column(
                "pieces", _look_up_chunks(requested_chunks, table, token_ids)
            )
            yield responses.append_column("vocabulary", pa.array(vocab_sizes))


def _segment_chunks(chunks: pa.BinaryArray, segment: Segmenter) -> pa.ListArray:
    batches = (
        chunks.slice(start, CHUNKS_PER_CALL)
        for start in range(0, len(chunks), CHUNKS_PER_CALL)
    )
    token_ids = [
        pa.array(segment(batch.cast(pa.string()).to_pylist()), pa.list_(pa.uint32()))
        for batch in batches
    ]
    return pa.concat_arrays(token_ids)


def _look_up_chunks(
    requested_chunks: list[pa.RecordBatch], table: pa.Table, token_ids: pa.ListArray
) -> pa.BinaryArray:
    row_indices = pc.index_in(
        pa.Table.from_batches(requested_chunks)["chunk"], column(table, "chunk")
    ).to_numpy()
    counts, responses = table["count"].to_numpy(), []
    for indices in np.split(
        row_indices,
        np.cumsum([len(entries) for entries in requested_chunks[:-1]], dtype=int),
    ):
        matches = token_ids.take(indices)
        responses.append(
            buffers.compress(
                matches.flatten().to_numpy(),
                matches.value_lengths().to_numpy(),
                counts[indices],
            )
        )
    return pa.array(responses, pa.binary())


def _assemble_block(
    block: pa.Table, responses: pa.Table, buckets: int, config: TokenizerConfig
) -> TokenizedBlock:
    counted, n_chunks, chunk_indices = buffers.decompress(block["positions"][0].as_py())
    bucket_ids = _assign_buckets(
        _decompress_chunks(block["chunks"][0].as_py())["chunk"], buckets
    )
    parts = [
        [np.empty(0, np.uint32)] * 3,
        *map(buffers.decompress, responses["pieces"].to_pylist()),
    ]
    ids, lengths, counts = map(np.concatenate, zip(*parts))
    # Responses list the chunks in bucket order, so remap the dictionary indices to match.
    response_indices = np.empty(len(bucket_ids), np.int32)
    response_indices[np.argsort(bucket_ids, kind="stable")] = np.arange(len(lengths))
    chunk_indices = response_indices[chunk_indices]

    encoded_chunks = buffers.from_bytes(
        ids.astype("<u4"), 4 * buffers.lengths_to_offsets(lengths)
    )
    data, offsets = buffers.to_bytes(encoded_chunks.take(chunk_indices))
    encoded_texts = buffers.from_bytes(
        data, offsets[buffers.lengths_to_offsets(n_chunks)]
    )
    prefix, suffix = (
        np.array(special_ids, "<u4").tobytes()
        for special_ids in (config.before, config.after)
    )
    return TokenizedBlock(
        column(block, "doc_ids").flatten(),
        counted.astype(bool),
        pc.binary_join_element_wise(prefix, encoded_texts, suffix, b""),
        n_chunks.astype(np.int64),
        chunk_indices,
        counts,
        int(np.sum(responses["vocabulary"].to_numpy())),
    )
