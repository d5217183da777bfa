"""The streaming jobs, each run as a backfill over the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from giftloom.plans.purchases import read_catalogue
from giftloom.plans.workspace import Workspace
from giftloom.queries.dates import AS_OF
from giftloom.sources.inputs import Inputs
from giftloom.streaming.activity import RollingActiveCounts
from giftloom.streaming.audience import LiveCandidates, LiveLedger, LivePayers
from giftloom.streaming.feeds import backfill
from giftloom.streaming.landing import EventLanding
from giftloom.streaming.offers import OfferPayments, OfferTriggers
from giftloom.streaming.purchases import LiveMatrix


def stream_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate events, returning per-partition counts of landed player events and guest events."""
    return backfill(
        EventLanding(Workspace.scratch(spark).folder), Inputs(spark, data_dir)
    )


def stream_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase matrix, updating it with each micro-batch."""
    inputs = Inputs(spark, data_dir)
    return backfill(
        LiveMatrix(Workspace.scratch(spark).folder, read_catalogue(inputs)), inputs
    )


def stream_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payers table, updating it with each micro-batch."""
    return backfill(
        LivePayers(Workspace.scratch(spark).folder), Inputs(spark, data_dir)
    )


def stream_rolling_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active player and login counts over a 24-hour window that slides hourly."""
    return backfill(
        RollingActiveCounts(Workspace.scratch(spark).folder), Inputs(spark, data_dir)
    )


def stream_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Maintain the candidate list, removing players as soon as they pay."""
    inputs = Inputs(spark, data_dir)
    folder = Workspace.scratch(spark).folder
    return backfill(
        LiveCandidates(
            folder, inputs["players"], inputs.or_empty("cooldown_ledger"), as_of
        ),
        inputs,
    )


def stream_ledger(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Maintain the cooldown ledger, setting the claim date of unclaimed entries as logins arrive."""
    inputs = Inputs(spark, data_dir)
    folder = Workspace.scratch(spark).folder
    return backfill(
        LiveLedger(
            folder, inputs["players"], inputs.or_empty("cooldown_ledger"), as_of
        ),
        inputs,
    )


def stream_offer_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate eligibility at each login and return the triggered offers."""
    inputs = Inputs(spark, data_dir)
    return backfill(
        OfferTriggers(Workspace.scratch(spark).folder, inputs["players"]), inputs
    )


def stream_offer_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each offer to all payments by the same account within the following week."""
    return backfill(
        OfferPayments(Workspace.scratch(spark).folder), Inputs(spark, data_dir)
    )
