"""Array arithmetic on texts and other rows of unequal length, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from giftloom.models.draws import GOLDEN_GAMMA, mix64

# Spans up to this length are hashed all at once, eight bytes at a time; the rare longer ones singly.
SHORT_SPAN_BYTES = 64
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of the given lengths start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each row of ``values``, whose rows have the given lengths. An empty row gives 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0], dtype=sums.dtype
    )
    return sums


def distinct_by_row(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each row in order, and the rows' new lengths. This sorts the rows of ``values``."""
    offsets = lengths_to_offsets(lengths)
    for row in np.split(values, offsets[1:-1]):
        row.sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    return values[is_new[:-1]], row_sums(is_new[:-1], lengths)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``texts`` end to end, without a copy, and the offsets of the texts in them."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``data``, cut at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], name: str, size: int
) -> Iterator[pa.RecordBatch]:
    """``batches`` in even parts of about ``size`` bytes of column ``name`` at most. No row is cut."""
    for batch in filter(len, batches):
        offsets = to_bytes(batch[name])[1]
        marks = np.linspace(0, offsets[-1], offsets[-1] // size + 2)[1:-1]
        cuts = np.unique([0, *np.searchsorted(offsets, marks), len(batch)])
        yield from (
            batch.slice(start, end - start) for start, end in zip(cuts[:-1], cuts[1:])
        )


def runs(
    kinds: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of equal, non-zero ``kinds`` within each text: their starts, their lengths, and their number by text."""
    changes = np.ones(len(kinds) + 1, bool)
    np.not_equal(kinds[1:], kinds[:-1], out=changes[1:-1])
    changes[offsets] = True
    edges = np.flatnonzero(changes)
    wanted = np.flatnonzero(kinds[edges[:-1]])
    starts = edges[wanted]
    return starts, edges[wanted + 1] - starts, np.diff(np.searchsorted(starts, offsets))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Whether each byte is neither a space nor one of the controls from tab to carriage return."""
    return (data != 32) & (data - np.uint8(9) > 4)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        + (eights[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, min(SHORT_SPAN_BYTES, lengths.max(initial=0)), 8):
        rest = lengths[longer] - done
        hashes[longer] = mix64(
            hashes[longer]
            ^ (eights[starts[longer] + done] & LOW_BYTE_MASKS[np.minimum(rest, 8)])
        )
        longer = longer[rest > 8]
    for span in longer:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def compress(*columns: np.ndarray) -> bytes:
    """Arrays of non-negative integers in few bytes: each in its narrowest type, bytes of equal rank together."""
    narrow = [
        column.astype(np.min_scalar_type(column.max(initial=0)), copy=False)
        for column in columns
    ]
    header = np.array(
        [
            len(narrow),
            *(size for column in narrow for size in (column.itemsize, len(column))),
        ],
        "<i8",
    )
    planes = [
        column.view(np.uint8).reshape(-1, column.itemsize).T.tobytes()
        for column in narrow
    ]
    return zstandard.compress(b"".join([header.tobytes(), *planes]), 1)


def decompress(blob: bytes) -> list[np.ndarray]:
    """The arrays that ``compress`` was given, as unsigned integers."""
    data = zstandard.decompress(blob)
    count = int.from_bytes(data[:8], "little")
    columns, start = [], 8 + 16 * count
    for width, length in (
        np.frombuffer(data, "<i8", 2 * count, 8).reshape(count, 2).tolist()
    ):
        planes = np.frombuffer(data, np.uint8, width * length, start).reshape(
            width, length
        )
        columns.append(planes.T.ravel().view(f"u{width}"))
        start += width * length
    return columns
