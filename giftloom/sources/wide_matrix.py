"""Read and write the purchase matrix as a wide CSV table with one row per account and one column per item.

Item names that differ only in case collide as Spark column names, and the CSV parser limits the number of columns.
Both the reader and the writer therefore process raw text lines by field position. Only the item names, which form
the header of every file, are collected to the driver.
"""

import csv
import io
import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.errors import InvalidInputError
from giftloom.runtime import cached, create_local_df
from giftloom.sources.csv_files import ACCOUNT_HEADER

CELLS_PER_FILE = 2_000_000

# Matches the text up to the first unquoted line break.
FIRST_RECORD_PATTERN = r'\A(?:[^"\r\n]++|"[^"]*+")*+'


def write_wide_matrix(matrix: DataFrame, path: str) -> None:
    """Write ``matrix`` as CSV files that each start with the header. Items are in code point order."""
    spark = matrix.sparkSession
    with cached(matrix.select("account_id", "item", "cnt")) as cells:
        buyer_counts = cells.groupBy("item").count().toArrow()
        items = sorted(buyer_counts["item"].to_pylist())
        min_files = math.ceil(sum(buyer_counts["count"].to_pylist()) / CELLS_PER_FILE)
        num_files = max(min_files, spark.sparkContext.defaultParallelism)

        item_positions = create_local_df(
            spark, enumerate(items), "column_no int, item string"
        )
        lines = (
            cells.join(F.broadcast(item_positions), "item")
            .repartition("account_id")
            .groupBy("account_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("column_no", "cnt"))).alias(
                    "cells"
                )
            )
            .select(
                F.pmod(F.xxhash64("account_id"), F.lit(num_files)),
                F.lit(False),
                _format_account_line(len(items)),
            )
        )
        headers = spark.range(num_files).select(
            "id", F.lit(True), F.lit(_format_csv_record([ACCOUNT_HEADER, *items]))
        )
        (
            lines.union(headers)
            .toDF("file_no", "is_header", "line")
            .repartitionById(num_files, F.col("file_no").cast("int"))
            .sortWithinPartitions(F.desc("is_header"))
            .select("line")
            .write.option("maxRecordsPerFile", 0)
            .text(path)
        )


def _format_csv_record(fields: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _format_account_line(num_items: int) -> Column:
    """Build an account's CSV line by filling the gaps between its sorted cells with zeros."""
    cells = F.col("cells")

    def fill_zeros_between(left: Column, right: Column) -> Column:
        return F.repeat(F.lit(",0"), right - left - 1)

    def format_padded_cell(cell: Column, index: Column) -> Column:
        previous_column_no = F.coalesce(F.get(cells, index - 1).column_no, F.lit(-1))
        return F.concat(
            fill_zeros_between(previous_column_no, cell.column_no), F.lit(","), cell.cnt
        )

    trailing_zeros = fill_zeros_between(
        F.element_at(cells, -1).column_no, F.lit(num_items)
    )
    return F.concat(
        "account_id",
        F.array_join(F.transform(cells, format_padded_cell), ""),
        trailing_zeros,
    )


def read_wide_matrix(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the header's item names and a DataFrame of accounts with their ``counts`` in the same order.

    Reading fails on a non-integer value, a row with the wrong number of fields, or a file with a different header.
    """
    header, lines = _read_header_and_lines(spark, path)
    if header[0] != ACCOUNT_HEADER:
        raise InvalidInputError(
            f"the header of {path} does not start with {ACCOUNT_HEADER}"
        )
    items, fields = header[1:], F.col("texts")
    length_error = F.raise_error(f"a line of {path} is not as long as the header")
    parsed = F.when(F.size(fields) == len(header), _parse_integers(fields)).otherwise(
        length_error
    )
    # Explode a single-element array so that downstream filters and projections do not parse each line again.
    lines = lines.select(F.split("value", ",").alias("texts")).select(
        F.explode(F.array(parsed)).alias("numbers")
    )
    counts = F.slice("numbers", 2, len(items))
    return items, lines.select(
        F.col("numbers")[0].alias("account_id"), counts.alias("counts")
    )


def _read_header_and_lines(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Return the header fields of one file and the lines of all files, excluding that header and empty lines."""
    lines = spark.read.text(path)
    value = F.col("value")
    first_row = lines.first()
    if first_row is None or not first_row.value:
        raise InvalidInputError(f"{path} has no header")
    header = first_row.value
    if header.count('"') % 2:
        # A column name contains a line break, so read whole files to separate the header from the data rows.
        files = spark.read.text(path, wholetext=True).withColumn(
            "value", F.ltrim(value, F.lit("\N{BYTE ORDER MARK}"))
        )
        header = files.select(F.regexp_extract(value, FIRST_RECORD_PATTERN, 0)).first()[
            0
        ]
        header_error = F.raise_error(f"the files of {path} have different headers")
        body = F.when(
            value.startswith(header), F.substr(value, F.lit(len(header) + 1))
        ).otherwise(header_error)
        lines = files.filter(value != "").select(
            F.explode(F.split(body, r"[\r\n]+")).alias("value")
        )
    return next(csv.reader(io.StringIO(header, newline=""))), lines.filter(
        ~value.isin(header, "")
    )


def read_wide_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide table and unpivot its nonzero values into ``account_id``, ``item`` and ``cnt``."""
    items, accounts = read_wide_matrix(spark, path)
    return (
        accounts.select(
            "account_id", F.posexplode_outer("counts").alias("column_no", "cnt")
        )
        .filter(F.col("cnt") != 0)
        .select(
            "account_id",
            F.get(_string_array_literal(items), "column_no").alias("item"),
            "cnt",
        )
    )


def _string_array_literal(values: list[str]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def _parse_integers(fields: Column) -> Column:
    """Parse an array of strings as integers, accepting the quotes and trailing ``.0`` that spreadsheets add."""
    cast_values = fields.try_cast("array<bigint>")

    def parse_or_raise(field: Column) -> Column:
        message = F.concat_ws(" ", F.lit("not a whole number:"), field)
        return F.coalesce(
            F.regexp_replace(field, r'\A"|(\.0+)?"?\z', "").try_cast("bigint"),
            F.raise_error(message),
        )

    return F.when(
        F.exists(cast_values, F.isnull), F.transform(fields, parse_or_raise)
    ).otherwise(cast_values)
