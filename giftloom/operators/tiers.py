"""Assign score tiers and A/B test groups within a batch of players."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.errors import InvalidInputError
from giftloom.functions.draws import draw
from giftloom.functions.gifts import mean_score, round_score, tier
from giftloom.operators.ordering import add_row_index
from giftloom.runtime import materialize


def _with_mean_score(picks: DataFrame) -> DataFrame:
    return materialize(picks.withColumn("mean_score", mean_score(F.col("picks.score"))))


def compute_tier_boundaries(scored: DataFrame) -> tuple[float, float] | None:
    """Return the 1/3 and 2/3 quantiles of ``mean_score``, or None if the batch is empty.

    Uses a distributed sort to get exact values, because Spark's ``percentile`` would collect every score in one task.
    """
    indexed, row_count = add_row_index(
        scored.select("mean_score", "account_id"), "place", "mean_score", "account_id"
    )
    if row_count == 0:
        return None
    low_index = (row_count - 1) // 3
    high_index = 2 * (row_count - 1) // 3
    boundaries = dict(
        indexed.filter(F.col("place").isin(low_index, high_index))
        .select("place", "mean_score")
        .collect()
    )
    return boundaries[low_index], boundaries[high_index]


def with_tiers(picks: DataFrame, strict: bool = False) -> DataFrame:
    """Add each account's ``mean_score``, its rounded value ``avg_scores``, and its tertile ``pred_proba``.

    Equal boundaries leave the middle tier empty, which raises an error if ``strict`` is set.
    """
    scored = _with_mean_score(picks)
    boundaries = compute_tier_boundaries(scored)
    if strict and boundaries and boundaries[0] == boundaries[1]:
        raise InvalidInputError(
            f"both tier edges are {boundaries[0]}: the scores do not fall into three tiers"
        )
    score, (low, high) = F.col("mean_score"), map(F.lit, boundaries or (0.0, 0.0))
    return scored.withColumns(
        {"avg_scores": round_score(score), "pred_proba": tier(score, low, high)}
    )


def with_approximate_tiers(picks: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate ``with_tiers`` without a sort, taking ``low_edge`` and ``high_edge`` from a quantile sketch."""
    scored = _with_mean_score(picks)
    boundaries = scored.select(
        F.percentile_approx("mean_score", [1 / 3, 2 / 3], round(1 / rank_error))
    ).scalar()
    with_boundaries = scored.withColumns(
        {"low_edge": boundaries[0], "high_edge": boundaries[1]}
    )
    return with_boundaries.withColumn(
        "pred_proba", tier(F.col("mean_score"), F.col("low_edge"), F.col("high_edge"))
    )


def assign_ab_groups(tiered: DataFrame, seed: int = 0) -> DataFrame:
    """Add a random ``ab_group``, stratified so that groups are balanced within each tier and across the batch.

    Accounts are sorted by tier, ordered randomly within each tier, and assigned alternately to B and A.
    """
    indexed = add_row_index(
        tiered, "place", "pred_proba", draw("group", seed, "account_id"), "account_id"
    ).rows
    return indexed.withColumn(
        "ab_group", F.when(F.col("place") % 2 == 0, "B").otherwise("A")
    ).drop("place")
