"""Streaming file sources. A feed is an optionally partitioned folder that continuously receives Parquet files."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftloom.runtime import BYTES_PER_BATCH, MAX_FILE_AGE
from giftloom.sources import schemas
from giftloom.sources.folders import Folder
from giftloom.sources.inputs import Inputs
from giftloom.streaming.job import StreamJob

ROWS_PER_COPIED_FILE = 100_000

# The column that defines arrival order for each table that can be used as a feed.
ARRIVAL_ORDER_COLUMNS = {"game_events": "part_date", "offer_log": "report_time"}


def read_feed(
    folder: Folder,
    schema: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
    file_glob: str = "*",
) -> DataFrame:
    """Stream the files in ``folder`` whose names match ``file_glob``, regardless of file age.

    A backlog is processed in micro-batches of bounded size.
    """
    options = {
        "maxBytesPerTrigger": bytes_per_batch,
        "maxFileAge": MAX_FILE_AGE,
        "pathGlobFilter": file_glob,
    }
    reader = folder.spark.readStream.schema(schema).options(**options)
    return reader.parquet(folder.path).select(StructType.fromDDL(schema).names)


def read_live_feeds(job: StreamJob, inputs: Inputs) -> list[DataFrame]:
    """Return a streaming DataFrame over the folder of each input table that ``job`` reads."""
    return [
        read_feed(inputs.location(name), schemas.INPUT_TABLES[name])
        for name in job.feeds
    ]


def backfill(job: StreamJob, inputs: Inputs, slices: int = 3) -> DataFrame:
    """Process historical data in ``slices`` runs, each resuming from the last checkpoint, and return the job's result.

    A table with more than ``slices`` files is streamed in place. Each run but the last reads one file, which verifies
    early that the job can resume, and the last run reads the rest. Spark cannot split a single file across
    micro-batches, so any other table is copied in slices of whole days, oldest first.
    """
    staged_feeds = {
        name: _StagedFeed(
            inputs[name],
            ARRIVAL_ORDER_COLUMNS[name],
            job.folder / "backfill" / name,
            slices,
        )
        for name in job.feeds
        if inputs.location(name).contents().files <= slices
    }

    def read_slice(name: str, slice_no: int) -> DataFrame:
        if name in staged_feeds:
            return read_feed(
                staged_feeds[name].deliver(slice_no), schemas.INPUT_TABLES[name]
            )
        slice_size = max(1, inputs.location(name).contents().size // slices)
        file_glob = (
            "*"
            if slice_no == slices - 1
            else _file_name_pattern(sorted(inputs[name].inputFiles()), slice_no)
        )
        return read_feed(
            inputs.location(name),
            schemas.INPUT_TABLES[name],
            min(slice_size, BYTES_PER_BATCH),
            file_glob,
        )

    for slice_no in range(slices):
        job.start(
            *[read_slice(name, slice_no) for name in job.feeds]
        ).awaitTermination()
    return job.read()


def _file_name_pattern(files: list[str], index: int) -> str:
    """Return a glob pattern for the name of ``files[index]``, or ``*`` if the index is past the end."""
    return (
        re.sub(r"[^\w.-]", "?", unquote(files[index].rpartition("/")[2]))
        if index < len(files)
        else "*"
    )


class _StagedFeed:
    """Stages a table's rows, unchanged, in roughly equal slices to be moved into a feed folder."""

    def __init__(self, table: DataFrame, time: str, folder: Folder, slices: int):
        self.waiting = folder / "waiting"
        self.feed = folder / "feed"
        if not self.waiting.exists():
            epoch_day = F.unix_date(F.to_date(time))
            quantiles = [(i + 1) / slices for i in range(slices)]
            cutoff_days = (
                table.select(F.percentile_approx(epoch_day, quantiles)).first()[0] or []
            )
            slice_no = sum(
                ((epoch_day > cutoff).cast("int") for cutoff in cutoff_days), F.lit(0)
            )
            with self.waiting.creating() as staging_dir:
                writer = table.withColumn("slice", slice_no).write.partitionBy("slice")
                writer.option("maxRecordsPerFile", ROWS_PER_COPIED_FILE).parquet(
                    staging_dir.path
                )

    def deliver(self, slice_no: int) -> Folder:
        """Move the files of slice ``slice_no`` into the feed folder and return that folder."""
        self.feed.create()
        for file in self.waiting.find(f"slice={slice_no}/*.parquet"):
            file.publish_as(self.feed / f"{slice_no}-{file.name}")
        return self.feed
