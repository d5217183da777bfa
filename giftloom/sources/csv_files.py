"""Readers and writers for the small CSV files supplied by users and external systems: sheets and account lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.errors import InvalidInputError

# Use standard CSV quoting and preserve whitespace.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

ACCOUNT_HEADER = "#account_id"

# Maps each sheet's column names to the headers used by the product team.
SHEET_HEADERS = {
    "item_catalogue": {"item": "品項", "fine_class": "分類-細分"},
    "gift_map": {"label": "分類-細分", "gifts_id": "gifts_id"},
}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the first record of a CSV file verbatim, stripping only the byte order mark."""
    first_row = spark.read.options(multiLine=True, **CSV_OPTIONS).csv(path).first()
    if first_row is None:
        raise InvalidInputError(f"{path} has no header")
    names = [name or "" for name in first_row]
    return [names[0].removeprefix("\N{BYTE ORDER MARK}"), *names[1:]]


def positional_string_schema(num_columns: int) -> str:
    """Build a schema of string columns ``c0``, ``c1``, etc. for reading a CSV file by position."""
    return ", ".join(f"c{index} string" for index in range(num_columns))


def read_sheet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a manually maintained CSV sheet into the schema of its table.

    Columns are matched by name or by the product team's header, and extra columns are ignored. Without a
    ``line_no`` column, the sheet must be a single file and rows are numbered in file order. This order is
    reliable because Spark never splits a multi-line CSV file.
    """
    header = read_header(spark, path)
    reader = spark.read.schema(positional_string_schema(len(header))).options(
        header=True, multiLine=True, **CSV_OPTIONS
    )
    raw_df = reader.csv(path)
    source_columns = {
        heading: F.col(f"c{index}") for index, heading in enumerate(header)
    }
    if "line_no" not in source_columns and len(raw_df.inputFiles()) > 1:
        raise InvalidInputError(
            f"{path} has several files, so it needs a line_no column"
        )
    columns = [
        source_columns.get("line_no", F.monotonically_increasing_id() + 1)
        .cast("bigint")
        .alias("line_no")
    ]
    for column, heading in SHEET_HEADERS[table_name].items():
        if column not in source_columns and heading not in source_columns:
            raise InvalidInputError(f"{path} has no column {column!r} or {heading!r}")
        columns.append(
            source_columns[column if column in source_columns else heading].alias(
                column
            )
        )
    return raw_df.select(columns)


def write_sheet(df: DataFrame, path: str, table_name: str) -> None:
    """Write a sheet's numbered rows with the product team's headers, in the format ``read_sheet`` expects."""
    df.withColumnsRenamed(SHEET_HEADERS[table_name]).write.options(
        header=True, quoteAll=True, **CSV_OPTIONS
    ).csv(path)


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read a single-column CSV of account IDs. A mismatched header or malformed ID fails the read."""
    reader = spark.read.schema(f"`{ACCOUNT_HEADER}` bigint")
    return (
        reader.options(header=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
        .toDF("account_id")
    )


def write_accounts(accounts: DataFrame, path: str) -> None:
    """Write a single-column CSV of account IDs."""
    account_ids = accounts.select(F.col("account_id").alias(ACCOUNT_HEADER))
    # Override the comment character ('#' by default), because the writer quotes a header that starts with it.
    account_ids.write.options(header=True, comment="!").csv(path)
