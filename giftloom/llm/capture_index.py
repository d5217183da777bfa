"""Builds a globally sorted index of the captures in many archives using an external merge sort.

Each task sorts the captures of its own archives into a run. The runs are range-partitioned into shards, and a loser
tree merges the run segments in each shard. A URL's captures may span shards, so popular URLs do not cause skew.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftloom.functions.times import from_epoch_micros
from giftloom.llm import buffers
from giftloom.llm.tables import stored
from giftloom.sources.folders import Folder

INDEX_SORT_COLUMNS = ["url_key", "micros", "archive", "offset"]
POSITION_SCHEMA = "shard long, line long, earlier long"


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together.

    For example, ``https://www.Example.org/a?b#c`` becomes ``org,example)/a?b``. The scheme, user info, ``www.``,
    default ports and fragment are dropped. Strings without ``://`` are only lowercased.
    """
    url = F.lower(F.coalesce(url, F.lit("")))
    host, path = (
        F.regexp_extract(url, r"://(?:[^/?#]*@)?(?:www\.)?([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    labels = F.reverse(F.split(F.regexp_replace(host, r":(80|443)$", ""), r"\."))
    return F.when(
        url.contains("://"), F.concat(F.array_join(labels, ","), F.lit(")/"), path)
    ).otherwise(url)


def build_capture_index(captures: DataFrame, shard_rows: int = 100_000) -> DataFrame:
    """Add ``url_key``, a 0-based global ``position`` and a 1-based ``capture_no`` to ``captures``.

    The index is sorted by the key of ``url`` and the ``captured`` timestamp, with ``archive`` and ``offset`` as
    tiebreakers. ``capture_no`` is the row number within each URL key. Nulls sort first, and duplicate rows get
    consecutive positions. Each task holds about ``shard_rows`` captures. Other columns pass through, unless an added
    column of the same name replaces them.
    """
    keys = (
        url_key(F.col("url")),
        F.coalesce(F.unix_micros("captured"), F.lit(-(2**63))),
        F.coalesce("archive", F.lit("")),
        F.coalesce("offset", F.lit(-1)),
    )
    keyed = captures.select(
        *[key.alias(name) for key, name in zip(keys, INDEX_SORT_COLUMNS)],
        F.struct("*").alias("row"),
    )
    run_columns = {
        "run": F.spark_partition_id(),
        "step": F.monotonically_increasing_id(),
    }
    runs = stored(
        keyed.sortWithinPartitions(INDEX_SORT_COLUMNS).withColumns(run_columns), "runs"
    )

    # A shuffle does not preserve row order, so restore the order of the run segments within each shard.
    shards = runs.repartitionByRange(
        max(1, math.ceil(runs.count() / shard_rows)), *INDEX_SORT_COLUMNS
    ).sortWithinPartitions("step")
    schema = StructType(
        [*runs.select("url_key", "row").schema, *StructType.fromDDL(POSITION_SCHEMA)]
    )
    merged = stored(shards.mapInArrow(_merge_shard, schema), "index")

    passthrough = [
        F.col("row")[name].alias(name)
        for name in captures.drop("url_key", "position", "capture_no").columns
    ]
    capture_offset = F.when(
        F.col("earlier") == F.col("line"), F.col("captures_before")
    ).otherwise(0)
    return merged.join(F.broadcast(_compute_shard_offsets(merged)), "shard").select(
        *passthrough,
        "url_key",
        (F.col("lines_before") + F.col("line")).alias("position"),
        (capture_offset + F.col("earlier") + 1).alias("capture_no"),
    )


def write_index(index: DataFrame, folder: Folder, file_rows: int = 1_000_000) -> None:
    """Atomically write the ``build_capture_index`` output for archived records to a new ``folder`` as CDXJ.

    Each line holds the URL key, a 14-digit UTC timestamp and a JSON object with the record's location. An empty key or
    null timestamp is written as ``-``. Files hold up to ``file_rows`` lines, and filename order matches index order.
    """
    timestamp = F.translate(
        from_epoch_micros(F.unix_micros("captured")).cast("string"), "-: ", ""
    ).substr(1, 14)
    renamed_columns = F.col("payload_digest").alias("digest"), F.col("archive").alias(
        "filename"
    )
    record_json = F.to_json(
        F.struct("url", "record_type", *renamed_columns, "offset", "length")
    )
    fields = F.nullif(F.col("url_key"), F.lit("")), timestamp, record_json
    line = F.concat_ws(" ", *[F.coalesce(field, F.lit("-")) for field in fields])
    lines = index.select("position", line.alias("line"))
    num_files = max(1, math.ceil(lines.count() / file_rows))
    partitioned = lines.repartitionById(
        num_files, (F.col("position") / file_rows).cast("int")
    )
    with folder.creating() as staging:
        partitioned.sortWithinPartitions("position").select("line").write.text(
            staging.path
        )


def merge_runs(runs: Iterable[Iterable[tuple]]) -> Iterator[tuple]:
    """K-way merge sorted ``runs`` with a loser tree. Each entry costs one comparison per tree level."""
    iterators = [iter(run) for run in runs] or [iter(())]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    losers = [0] * num_runs
    winners = [*[0] * num_runs, *range(num_runs)]
    for node in reversed(range(1, num_runs)):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), winner + num_runs
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (nonempty_batches := list(filter(len, batches))):
        return
    shard = pa.Table.from_batches(nonempty_batches).combine_chunks()
    entries = list(
        zip(
            *[shard[name].to_pylist() for name in INDEX_SORT_COLUMNS], range(len(shard))
        )
    )
    run_starts = np.unique(shard["run"], return_index=True)[1]
    runs = (
        entries[start:end]
        for start, end in zip(run_starts, [*run_starts[1:], len(shard)])
    )
    shard = shard.select(["url_key", "row"]).take(
        [entry[-1] for entry in merge_runs(runs)]
    )
    key_counts = np.bincount(
        shard["url_key"].combine_chunks().dictionary_encode().indices
    )
    positions = (
        np.full(len(shard), TaskContext.get().partitionId()),
        np.arange(len(shard)),
        buffers.ranges(0, key_counts),
    )
    yield from pa.table(
        [*shard.columns, *positions],
        names=["url_key", "row", "shard", "line", "earlier"],
    ).to_batches()


def _compute_shard_offsets(merged: DataFrame) -> DataFrame:
    """For each shard, count the captures in preceding shards, both in total and for the shard's first URL key."""
    shards = merged.groupBy("shard").agg(
        F.count("*").alias("lines"),
        F.min("url_key").alias("first_key"),
        F.max("url_key").alias("last_key"),
        F.max(F.col("line") - F.col("earlier")).alias("last_key_from"),
    )
    shard_window = Window.orderBy("shard")
    preceding = shard_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_key = F.col("first_key").eqNullSafe(F.lag("last_key").over(shard_window))
    shards = shards.withColumns(
        {
            "lines_before": F.zeroifnull(F.sum("lines").over(preceding)),
            "continues": continues_key,
        }
    )
    has_new_key = ~F.col("continues") | (F.col("last_key_from") > 0)
    key_start = F.max(
        F.when(has_new_key, F.col("lines_before") + F.col("last_key_from"))
    ).over(preceding)
    captures_before = F.when(
        F.col("continues"), F.col("lines_before") - key_start
    ).otherwise(0)
    return shards.select(
        "shard", "lines_before", captures_before.alias("captures_before")
    )
