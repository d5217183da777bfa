"""Queries for player activity, offer eligibility and the cooldown ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from giftloom.operators import audience, ledger
from giftloom.plans import candidates
from giftloom.plans.upkeep import export_ledger
from giftloom.plans.workspace import Workspace
from giftloom.queries.dates import AS_OF, PREVIOUS_RUN
from giftloom.sources.inputs import Inputs


def active_players(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the players who logged in during the last 24 hours, at least seven days after registering."""
    inputs = Inputs(spark, data_dir)
    return audience.get_active_players(inputs["game_events"], inputs["players"], as_of)


def payer_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paying accounts, which are excluded from offers, with their first and last payment times."""
    return audience.payers(Inputs(spark, data_dir)["game_events"])


def build_candidates(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the candidate job and return the active, tenured players who have never paid and are not in cooldown."""
    workspace = Workspace.scratch(spark)
    candidates.build_candidates(Inputs(spark, data_dir), workspace, as_of)
    return candidates.read_candidates(workspace, as_of)


def daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, tenured and not-yet-paying players for each day of the event log."""
    inputs = Inputs(spark, data_dir)
    return audience.daily_audience(inputs["game_events"], inputs["players"])


def ledger_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Remove expired cooldowns, set the claim date of newly claimed offers, and return the stored ledger."""
    active_df = active_players(spark, data_dir, as_of)
    return candidates.refresh_ledger(
        Inputs(spark, data_dir), Workspace.scratch(spark), active_df, as_of
    )


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the requested accounts into the ledger as unclaimed offers, export it as JSON, and return it."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.scratch(spark)
    merged_ledger = ledger.add_offers(
        candidates.read_current_ledger(inputs, workspace), inputs["score_requests"]
    )
    stored_ledger = workspace.ledger.replace(merged_ledger, "offers")
    export_ledger(workspace)
    return stored_ledger.withColumnRenamed("status", "outcome")


def ledger_reconcile(
    spark: SparkSession, data_dir: str, as_of: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Reconcile the stored ledger against one rebuilt from delivered offers and logins."""
    inputs = Inputs(spark, data_dir)
    rebuilt_ledger = ledger.rebuild(inputs["offer_log"], inputs["game_events"], as_of)
    return ledger.reconcile(
        Workspace.scratch(spark).save("rebuilt_ledger", rebuilt_ledger),
        inputs["cooldown_ledger"],
    )


def unclaimed_entries(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    stale_after_days: int = 30,
) -> DataFrame:
    """Report how long each account with an unclaimed ledger entry has been inactive."""
    inputs = Inputs(spark, data_dir)
    entries = inputs["cooldown_ledger"]
    offer_log = inputs["offer_log"]
    events = inputs["game_events"]
    return ledger.find_unclaimed(entries, offer_log, events, as_of, stale_after_days)
