"""Queries that derive purchase entries, the interaction matrix and ratings from the event log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.operators import matrix, purchases
from giftloom.operators.affinity import find_similar_items
from giftloom.operators.sheets import with_item_class
from giftloom.plans.purchases import (
    IncrementalMatrix,
    read_catalogue,
    load_purchase_matrix,
    quarantine_purchases,
    rated_matrix,
)
from giftloom.plans.upkeep import draft_catalogue
from giftloom.plans.workspace import Workspace
from giftloom.queries.dates import FIRST_INCREMENT, LAST_DAY
from giftloom.sources.inputs import Inputs


def parse_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all free purchases and return the valid entries."""
    return purchases.parse_purchases(Inputs(spark, data_dir)["game_events"])


def rejected_purchases(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the quarantined free purchase entries with their rejection cause."""
    return quarantine_purchases(
        Inputs(spark, data_dir), Workspace.scratch(spark), strict
    )


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return free purchase totals per account and catalogue item."""
    return Workspace.scratch(spark).save(
        "matrix", load_purchase_matrix(Inputs(spark, data_dir))
    )


def scaled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale purchase counts per item to [0, 1] and return the positive ratings."""
    return matrix.filter_rated(rated_matrix(Inputs(spark, data_dir))).drop("cnt")


def requested_players_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix rows of the accounts requested for scoring, with their item classes."""
    inputs = Inputs(spark, data_dir)
    interactions = load_purchase_matrix(inputs, inputs["score_requests"])
    return with_item_class(interactions, read_catalogue(inputs)).select(
        "account_id", "item", "fine_class", "cnt"
    )


def ratings_without_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings with the excluded classes filtered out before scaling."""
    return matrix.filter_rated(
        rated_matrix(Inputs(spark, data_dir), without_excluded=True)
    )


def merge_matrix_increments(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_INCREMENT,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Build the matrix from a base load and daily increments. The last increment also covers all later dates.

    The second increment is then replayed to simulate a scheduler retry. Merges are idempotent, so this is a no-op.
    """
    inputs = Inputs(spark, data_dir)
    part_date = F.col("part_date")
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days)
    ]
    increments = [(str(day), part_date == day) for day in days] + [
        (f"from-{last_day}", part_date >= last_day)
    ]
    incremental_matrix = IncrementalMatrix(
        Workspace.scratch(spark).folder / "matrix", read_catalogue(inputs)
    )
    for name, predicate in [
        ("base", part_date < first_day),
        *increments,
        *increments[1:2],
    ]:
        incremental_matrix.merge(name, inputs["game_events"].filter(predicate))
    return incremental_matrix.read()


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the ratings with a reproducible random 20% flagged as the test set."""
    return matrix.with_holdout(scaled_ratings(spark, data_dir), seed)


def item_purchase_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all purchased or catalogued items by purchase frequency, for catalogue maintenance."""
    inputs = Inputs(spark, data_dir)
    return purchases.rank_items(
        purchases.parse_purchases(inputs["game_events"]), read_catalogue(inputs)
    )


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of purchases covered by the catalogue. A drop means the catalogue needs updating."""
    inputs = Inputs(spark, data_dir)
    return purchases.listed_share(
        purchases.parse_purchases(inputs["game_events"]), read_catalogue(inputs)
    )


def co_purchased_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar items for each item, by Jaccard similarity of their buyers."""
    return find_similar_items(load_purchase_matrix(Inputs(spark, data_dir)))


def draft_catalogue_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a revised catalogue and return each unlisted item's proposed class, based on buyer similarity."""
    proposals, _ = draft_catalogue(Inputs(spark, data_dir), Workspace.scratch(spark))
    return proposals
