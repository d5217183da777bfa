"""The account-item interaction matrix in long format (one row per cell) and the ratings derived from it."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.functions.draws import random_bernoulli
from giftloom.operators.ordering import (
    add_index_in_stored_order,
    add_row_index,
    index_distinct_values,
)
from giftloom.operators.purchases import (
    REJECTION_COLUMNS,
    validate_entries,
    parse_purchases,
)
from giftloom.operators.sketches import bloom_prefilter
from giftloom.runtime import can_broadcast, broadcast_if_small, materialize

CELL_KEYS = ["account_id", "item"]


def get_listed_purchases(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return purchase entries for catalogue items, with outfits mapped to their class."""
    return (
        parse_purchases(events)
        .join(broadcast_if_small(catalogue.select("item", "matrix_item")), "item")
        .select("account_id", F.col("matrix_item").alias("item"), "cnt", "part_date")
    )


def compute_cell_totals(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the net count per account and item. Refunds can make it zero or negative."""
    return (
        get_listed_purchases(events, catalogue)
        .groupBy(CELL_KEYS)
        .agg(F.sum("cnt").alias("cnt"))
    )


def filter_positive_totals(totals: DataFrame) -> DataFrame:
    """Keep only positive totals, which form the cells of the matrix."""
    return totals.filter(F.col("cnt") > 0)


def interaction_matrix(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the matrix of net quantities acquired for free, per account and item."""
    return filter_positive_totals(compute_cell_totals(events, catalogue))


def build_matrix_and_rejections(
    events: DataFrame, catalogue: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute ``interaction_matrix`` and ``rejected_purchases`` in a single scan of the event log."""
    entries = validate_entries(events).join(
        broadcast_if_small(catalogue.select("item", "matrix_item")), "item", "left"
    )
    # Give each rejected entry a unique ID so that the aggregation preserves duplicates.
    rejection = F.when(
        F.col("cause").isNotNull(),
        F.struct(*REJECTION_COLUMNS, F.monotonically_increasing_id().alias("no")),
    )
    relevant_entries = entries.filter("cause IS NOT NULL OR matrix_item IS NOT NULL")
    keyed_entries = relevant_entries.select(
        "account_id",
        F.col("matrix_item").alias("item"),
        rejection.alias("rejection"),
        "cnt",
    )
    totals = materialize(
        keyed_entries.groupBy(*CELL_KEYS, "rejection").agg(F.sum("cnt").alias("cnt"))
    )
    rejections = (
        totals.filter("rejection IS NOT NULL")
        .select("account_id", "rejection.*")
        .drop("no")
    )
    return (
        filter_positive_totals(totals.filter("rejection IS NULL").drop("rejection")),
        rejections,
    )


def filter_by_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep rows whose account is in ``accounts``, which may contain nulls and duplicates."""
    return df.join(accounts.select("account_id").distinct(), "account_id", "left_semi")


def build_matrix_for_accounts(
    events: DataFrame, catalogue: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build ``interaction_matrix`` for the given ``accounts`` only.

    A small account list is broadcast to filter events before parsing. A larger one is applied as an approximate
    Bloom filter and then joined to the totals, since shuffling raw events would cause skew on hot accounts.
    """
    if not can_broadcast(accounts):
        return filter_by_accounts(
            interaction_matrix(bloom_prefilter(events, accounts), catalogue), accounts
        )
    account_ids = F.broadcast(accounts.select("account_id"))
    return interaction_matrix(
        events.join(account_ids, "account_id", "left_semi"), catalogue
    )


def get_distinct_items(matrix: DataFrame) -> DataFrame:
    """Return the distinct items in the matrix."""
    return matrix.select("item").distinct()


def count_buyers_per_item(matrix: DataFrame) -> DataFrame:
    """Count the accounts that have a matrix cell for each item."""
    return matrix.groupBy("item").agg(F.count("*").alias("buyers"))


def with_ratings(matrix: DataFrame) -> DataFrame:
    """Add ``rating``: each cell's count, min-max scaled to [0, 1] per item.

    Missing cells count as implicit zeros. An item whose minimum equals its maximum is rated 0 for all accounts.
    The input matrix is checkpointed, so the result is cheap to reuse.
    """
    matrix = materialize(matrix)
    num_accounts = matrix.select(F.count_distinct("account_id")).scalar()
    implicit_zero = F.when(F.col("buyers") < num_accounts, 0)
    item_ranges = (
        matrix.groupBy("item")
        .agg(
            F.min("cnt").alias("lo"),
            F.max("cnt").alias("hi"),
            F.count("*").alias("buyers"),
        )
        .select(
            "item",
            F.least("lo", implicit_zero).alias("lo"),
            F.greatest("hi", implicit_zero).alias("hi"),
        )
    )
    rating = F.coalesce(
        F.try_divide(F.col("cnt") - F.col("lo"), F.col("hi") - F.col("lo")), F.lit(0.0)
    )
    return matrix.join(broadcast_if_small(item_ranges), "item").select(
        *CELL_KEYS, "cnt", rating.alias("rating")
    )


def filter_rated(cells: DataFrame) -> DataFrame:
    """Keep cells with a positive rating."""
    return cells.filter(F.col("rating") > 0)


def with_holdout(
    cells: DataFrame, seed: int = 0, test_fraction: float = 0.2
) -> DataFrame:
    """Add ``is_test``, flagging a random ``test_fraction`` of the rated cells. Deterministic for a given seed."""
    return cells.withColumn(
        "is_test",
        (F.col("rating") > 0)
        & random_bernoulli(test_fraction, "holdout", seed, *CELL_KEYS),
    )


def build_account_histories(cells: DataFrame, *fields: str | Column) -> DataFrame:
    """Collect each account's rows into ``cells``, an array of structs with the item and the given fields.

    Array length is bounded by the catalogue size, regardless of purchase volume. Rows are repartitioned before
    grouping, since partial aggregation would require a sort without reducing the shuffle size.
    """
    by_account = cells.repartition("account_id").groupBy("account_id")
    return by_account.agg(F.collect_list(F.struct("item", *fields)).alias("cells"))


class SparseMatrix(NamedTuple):
    """Ratings in coordinate (COO) format, with mappings from indices to accounts and items."""

    accounts: DataFrame
    items: DataFrame
    entries: DataFrame


def to_sparse(cells: DataFrame) -> SparseMatrix:
    """Assign 0-based indices to the accounts, items and rated cells of ``with_ratings``, in row-major order."""
    accounts = add_row_index(
        build_account_histories(cells, "rating"), "row_no", "account_id"
    ).rows
    sorted_cells = accounts.select(
        "account_id", "row_no", F.inline(F.sort_array("cells"))
    )
    items = index_distinct_values(sorted_cells, "item", "column_no").rows
    entries = add_index_in_stored_order(
        filter_rated(sorted_cells), "entry_no"
    ).rows.join(broadcast_if_small(items), "item")
    return SparseMatrix(
        accounts.select("account_id", "row_no"),
        items,
        entries.select(*CELL_KEYS, "row_no", "column_no", "entry_no", "rating"),
    )
