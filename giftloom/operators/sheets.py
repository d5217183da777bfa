"""Deduplicate the two manually maintained sheets to one row per key. Strings are always compared exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom import rules
from giftloom.functions.gifts import is_excluded_class


def _is_non_empty(key_col: str, value_col: str) -> Column:
    return (F.col(key_col) != "") & (F.col(value_col) != "")


def clean_catalogue(sheet: DataFrame) -> DataFrame:
    """Deduplicate the catalogue to one class per item, keeping the last line.

    ``matrix_item`` is the item's key in the model: outfits are too numerous to model individually, so they
    are rolled up to their class. ``excluded`` flags the classes that are never offered.
    """
    items = (
        sheet.filter(_is_non_empty("item", "fine_class"))
        .groupBy("item")
        .agg(
            F.max_by("fine_class", "line_no").alias("fine_class"),
            F.count_distinct("fine_class").alias("class_count"),
        )
    )
    item = F.col("item")
    fine_class = F.col("fine_class")
    return items.select(
        item,
        fine_class,
        F.when(item.contains(rules.OUTFIT_MARKER), fine_class)
        .otherwise(item)
        .alias("matrix_item"),
        is_excluded_class(fine_class).alias("excluded"),
        "class_count",
    )


def clean_gift_map(sheet: DataFrame) -> DataFrame:
    """Deduplicate the gift map to one gift id per label, keeping the first line."""
    return (
        sheet.filter(_is_non_empty("label", "gifts_id"))
        .groupBy("label")
        .agg(
            F.min_by("gifts_id", "line_no").alias("gifts_id"),
            F.min("line_no").alias("line_no"),
            F.count_distinct("gifts_id").alias("id_count"),
        )
    )


def unused_catalogue_lines(sheet: DataFrame) -> DataFrame:
    """Return the lines that ``clean_catalogue`` drops, for the sheet's maintainer to fix."""
    return _find_unused_lines(sheet, "item", "fine_class", F.max("line_no"))


def unused_gift_map_lines(sheet: DataFrame) -> DataFrame:
    """Return the lines that ``clean_gift_map`` drops, for the sheet's maintainer to fix."""
    return _find_unused_lines(sheet, "label", "gifts_id", F.min("line_no"))


def _find_unused_lines(
    sheet: DataFrame, key_col: str, value_col: str, used_line_agg: Column
) -> DataFrame:
    is_populated = _is_non_empty(key_col, value_col)
    used_lines = (
        sheet.filter(is_populated)
        .groupBy(key_col)
        .agg(used_line_agg.alias("used_line_no"))
    )
    problem = F.when(is_populated, "overridden").otherwise("ignored")
    return (
        sheet.join(used_lines, key_col, "left")
        .filter(~F.col("line_no").eqNullSafe(F.col("used_line_no")))
        .select(*sheet.columns, problem.alias("problem"), "used_line_no")
    )


def with_item_class(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the ``fine_class`` and ``excluded`` columns for each row's item.

    Items missing from the catalogue, such as rolled-up outfits or retired items, use their own name as the class.
    """
    fine_class = F.coalesce("fine_class", "item")
    return df.join(catalogue.select("item", "fine_class"), "item", "left").select(
        *df.columns,
        fine_class.alias("fine_class"),
        is_excluded_class(fine_class).alias("excluded")
    )


def get_allowed_classes(catalogue: DataFrame) -> DataFrame:
    """Return the distinct classes that may be offered."""
    return catalogue.filter(~F.col("excluded")).select("fine_class").distinct()
