"""Reader and writer for the source system's CSV exports of the event log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from giftloom.runtime import BYTES_PER_BATCH, MAX_FILE_AGE
from giftloom.sources import schemas
from giftloom.sources.csv_files import CSV_OPTIONS

# Export header, in the same order as the event table's columns.
EXPORT_HEADER = (
    "#account_id",
    "#event_time",
    "$part_date",
    "$part_event",
    "reason",
    "item_gain",
    "diamond_consume_amount",
)

# Values may contain newlines, so files are not splittable and each is read by a single task.
ROWS_PER_EXPORT_FILE = 250_000


def write_exports(
    events: DataFrame, path: str, rows_per_file: int = ROWS_PER_EXPORT_FILE
) -> None:
    """Export ``events`` as CSV files of at most ``rows_per_file`` rows each, preserving fractional seconds."""
    export_df = events.withColumn(
        "event_time", F.col("event_time").cast("string")
    ).toDF(*EXPORT_HEADER)
    export_df.write.options(
        header=True, comment="!", maxRecordsPerFile=rows_per_file, **CSV_OPTIONS
    ).csv(path)


def stream_exports(spark: SparkSession, path: str) -> DataFrame:
    """Stream records from all export files arriving under ``path``. A mismatched header fails the read.

    In addition to the event columns, ``bad_line`` contains the text of a malformed or incomplete record, and
    ``source_file`` contains the input file path.
    """
    event_schema = StructType.fromDDL(schemas.GAME_EVENTS)
    fields = [
        StructField(name, field.dataType)
        for name, field in zip(EXPORT_HEADER, event_schema, strict=True)
    ]
    raw_df = (
        spark.readStream.schema(StructType(fields).add("bad_line", StringType()))
        .options(
            header=True,
            enforceSchema=False,
            multiLine=True,
            recursiveFileLookup=True,
            **CSV_OPTIONS,
        )
        .options(
            columnNameOfCorruptRecord="bad_line",
            maxBytesPerTrigger=BYTES_PER_BATCH,
            maxFileAge=MAX_FILE_AGE,
        )
        .csv(path)
        .select("*", "_metadata.file_path")
        .toDF(*event_schema.names, "bad_line", "source_file")
    )
    incomplete_line = F.when(
        _is_incomplete(), F.to_csv(F.struct(*event_schema.names), {"escape": '"'})
    )
    return raw_df.withColumn("bad_line", F.coalesce("bad_line", incomplete_line))


def _is_incomplete() -> Column:
    return (
        F.col("event_time").isNull()
        | F.col("part_date").isNull()
        | F.col("part_event").isNull()
    )
