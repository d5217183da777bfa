"""Approximate queries with bounded error, for when exact results are too expensive to compute."""

from pyspark.sql import DataFrame, SparkSession

from giftloom.models.store import get_factor_tables
from giftloom.operators import audience, scoring, sketches
from giftloom.operators.purchases import parse_purchases
from giftloom.operators.tiers import with_approximate_tiers
from giftloom.plans.purchases import read_catalogue, load_purchase_matrix
from giftloom.plans.workspace import Workspace
from giftloom.sources.inputs import Inputs


def approx_score_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every player with picks to a tier, using boundaries from a quantile sketch."""
    inputs = Inputs(spark, data_dir)
    picks = scoring.select_allowed_picks(
        get_factor_tables(inputs).newest(),
        load_purchase_matrix(inputs),
        read_catalogue(inputs),
    )
    return with_approximate_tiers(picks).drop("picks")


def approx_top50_unseen(
    spark: SparkSession, data_dir: str, effort: float = scoring.DEFAULT_SEARCH_EFFORT
) -> DataFrame:
    """Approximate each player's top 50 unseen items by searching only the most promising item clusters."""
    inputs = Inputs(spark, data_dir)
    shortlists = scoring.build_approximate_shortlists(
        get_factor_tables(inputs).newest(), load_purchase_matrix(inputs), effort=effort
    )
    return scoring.explode_with_position(
        shortlists, "shortlist", "rank_no", "item", "score"
    )


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active players from one stored sketch per day."""
    daily_sketches = sketches.build_daily_sketches(
        Inputs(spark, data_dir)["game_events"]
    )
    return sketches.estimate_rolling_active_accounts(
        Workspace.scratch(spark).save("login_sketches", daily_sketches)
    )


def approx_payer_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every account that has logged in against a stored Bloom filter of payers."""
    events = Inputs(spark, data_dir)["game_events"]
    bloom_filter = Workspace.scratch(spark).save(
        "payer_filter", sketches.build_bloom_filter(audience.payers(events))
    )
    return sketches.with_bloom_membership(
        audience.get_login_times(events).select("account_id").distinct(),
        bloom_filter,
        "maybe_payer",
    )


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that make up at least 0.4% of all purchase entries, whether or not they are in the catalogue."""
    inputs = Inputs(spark, data_dir)
    return sketches.find_frequent_items(
        parse_purchases(inputs["game_events"]), read_catalogue(inputs)
    )
