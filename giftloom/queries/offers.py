"""Queries for picks, offers and end-to-end daily runs, based on the latest supplied model."""

from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.models.store import get_factor_tables
from giftloom.operators import audience, ledger, offers, scoring, tiers
from giftloom.operators.sheets import clean_gift_map
from giftloom.plans import candidates, daily, prediction
from giftloom.plans.purchases import read_catalogue, load_purchase_matrix
from giftloom.plans.workspace import JobStatus, Workspace
from giftloom.queries.dates import AS_OF, LAST_DAY, REPLAY_START
from giftloom.runtime import (
    broadcast_if_small,
    create_local_df,
    materialize,
    scratch_path,
)
from giftloom.sources import schemas
from giftloom.sources.csv_files import read_accounts
from giftloom.sources.inputs import Inputs
from giftloom.sources.reports import read_reports


def _compute_picks(inputs: Inputs, requested_only: bool = False) -> DataFrame:
    matrix = load_purchase_matrix(
        inputs, inputs["score_requests"] if requested_only else None
    )
    return scoring.select_allowed_picks(
        get_factor_tables(inputs).newest(), matrix, read_catalogue(inputs)
    )


def top50_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-scoring items that each player has not yet purchased."""
    inputs = Inputs(spark, data_dir)
    shortlists = scoring.shortlists(
        get_factor_tables(inputs).newest(), load_purchase_matrix(inputs)
    )
    return scoring.explode_with_position(
        shortlists, "shortlist", "rank_no", "item", "score"
    )


def top3_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's top three shortlisted items in allowed classes, and save them with the model version."""
    inputs = Inputs(spark, data_dir)
    model = get_factor_tables(inputs).newest()
    pick_lists = scoring.select_allowed_picks(
        model, load_purchase_matrix(inputs), read_catalogue(inputs)
    )
    picks = scoring.explode_with_position(
        pick_lists, "picks", "slot", "item", "fine_class", "rank_no", "score"
    )
    versioned_picks = picks.withColumn(
        "model_version", F.lit(model.version).cast("bigint")
    )
    return Workspace.scratch(spark).save("picks", versioned_picks).drop("model_version")


def fill_short_lists(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Pad each player's picks to three slots with random allowed classes."""
    inputs = Inputs(spark, data_dir)
    padded_picks = offers.with_slots(
        _compute_picks(inputs), read_catalogue(inputs), seed
    )
    return scoring.explode_with_position(
        padded_picks, "slots", "slot", "item", "fine_class", "score", "is_filler"
    )


def score_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the requested players to low, medium and high tertiles by the mean score of their picks."""
    return tiers.with_tiers(
        _compute_picks(Inputs(spark, data_dir), requested_only=True)
    ).drop("picks")


def ab_groups(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Split the requested players evenly into groups A and B, stratified by tier."""
    assignments = tiers.assign_ab_groups(score_tiers(spark, data_dir), seed)
    tier_sizes = broadcast_if_small(
        assignments.groupBy("pred_proba").agg(F.count("*").alias("tier_size"))
    )
    return assignments.join(tier_sizes, "pred_proba").select(
        "account_id", "pred_proba", "tier_size", "ab_group"
    )


def gift_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes, numbered labels and gift IDs of each player's picks."""
    inputs = Inputs(spark, data_dir)
    gift_map = clean_gift_map(inputs["gift_map"])
    return offers.with_gifts(
        _compute_picks(inputs), F.col("picks.fine_class"), gift_map
    ).drop("picks")


def gift_map_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labels that a run could need, which of them lack a gift ID, and how many players each affects."""
    inputs = Inputs(spark, data_dir)
    return offers.get_required_labels(
        _compute_picks(inputs),
        read_catalogue(inputs),
        clean_gift_map(inputs["gift_map"]),
    )


def popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed items with the most buyers for the requested players the model cannot serve."""
    inputs = Inputs(spark, data_dir)
    model = get_factor_tables(inputs).newest()
    matrix = materialize(load_purchase_matrix(inputs))
    return offers.popular_fallback(
        inputs["score_requests"], model, matrix, read_catalogue(inputs)
    )


def eligibility_reasons(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Explain why each player who logged in does or does not get an offer."""
    inputs = Inputs(spark, data_dir)
    events = inputs["game_events"]
    cooldowns = ledger.filter_unexpired(inputs.or_empty("cooldown_ledger"), as_of)
    logged_in = audience.with_exclusion_reason(
        audience.summarize_activity(events, as_of), inputs["players"], cooldowns
    )
    return offers.explain_outcomes(
        logged_in, get_factor_tables(inputs).newest(), events, read_catalogue(inputs)
    )


def predict_gifts(
    spark: SparkSession, data_dir: str, report_time: datetime = AS_OF
) -> DataFrame:
    """Run the prediction job on the requested accounts and return its offers."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace.scratch(spark)
    prediction.predict(inputs, workspace, inputs["score_requests"], report_time)
    offers_df = prediction.offer_table(workspace, report_time).read()
    return offers_df.withColumn("account_id", F.col("account_id").cast("string"))


def rollback_model(
    spark: SparkSession, data_dir: str, report_time: datetime = AS_OF
) -> DataFrame:
    """Roll back from the latest supplied model version to the previous one, and run a prediction with each.

    One run pins the latest version and the other uses the promoted version. Each has its own report and ledger.
    """
    inputs = Inputs(spark, data_dir)
    store = Workspace.scratch(spark).models()
    versions = store.adopt(
        get_factor_tables(inputs).all(), materialize(load_purchase_matrix(inputs))
    )
    if len(versions) > 1:
        store.promote(versions[-2])

    def run_prediction(choice: str, version: int | None) -> DataFrame:
        workspace = Workspace.scratch(spark)
        model_source = prediction.stored_model_source(version, store)
        prediction.predict(
            inputs, workspace, inputs["score_requests"], report_time, model_source
        )
        return (
            prediction.offer_table(workspace, report_time)
            .read()
            .select(
                F.lit(choice).alias("choice"),
                F.col("account_id").cast("string"),
                F.lit(store.in_use() if version is None else version)
                .cast("bigint")
                .alias("model_version"),
                "picked_items",
                "gifts_id",
                "avg_scores",
                "pred_proba",
            )
        )

    return run_prediction("named", max(versions, default=None)).union(
        run_prediction("promoted", None)
    )


def job_statuses(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Simulate a scheduler that relies only on job statuses: build candidates, predict with a missing model, and retry.

    Each call has its own output location. Its result row holds the row counts of that output and the ledger afterwards.
    """
    inputs = Inputs(spark, data_dir)
    workspace_path = scratch_path(spark, "workspace")
    rows = []

    def open_workspace() -> Workspace:
        return Workspace(spark, workspace_path, outputs=scratch_path(spark, "outputs"))

    def record_call(status: JobStatus, result: DataFrame) -> None:
        rows.append(
            (
                len(rows) + 1,
                status.succeeded,
                result.count(),
                open_workspace().ledger.read().count(),
            )
        )

    status = candidates.build_candidates(inputs, open_workspace(), as_of)
    accounts = (
        read_accounts(spark, status.location)
        if status.succeeded
        else create_local_df(spark, [], schemas.ACCOUNTS)
    )
    record_call(status, accounts)
    for model_source in (prediction.promoted_model, prediction.supplied_model):
        status = prediction.predict(
            inputs, open_workspace(), accounts, as_of, model_source
        )
        record_call(
            status, read_reports(spark, [status.location] if status.succeeded else [])
        )
    return create_local_df(
        spark,
        rows,
        "call_no int, succeeded boolean, result_rows bigint, ledger_rows bigint",
    )


def daily_offer_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily pipeline and return the resulting ledger, with the scores of the new offers."""
    workspace = Workspace.scratch(spark)
    daily.run_day(Inputs(spark, data_dir), workspace, as_of)
    return daily.build_daily_summary(workspace, as_of)


class _SimulatedFailure(Exception):
    """Raised to abort a run when testing failure recovery."""


def daily_run_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Test recovery: fail a run between its report and its ledger commit, rerun it twice, then run the next day.

    Returns the offers in both days' reports, with their state in the final ledger.
    """

    def inject_failure(report: DataFrame) -> None:
        raise _SimulatedFailure("stopped after the report was published")

    inputs = Inputs(spark, data_dir)
    path = Workspace.scratch(spark).folder.path
    with suppress(_SimulatedFailure):
        daily.run_day(inputs, Workspace(spark, path), as_of, deliver=inject_failure)
    for run_time in (as_of, as_of, as_of + timedelta(days=1)):
        daily.run_day(inputs, Workspace(spark, path), run_time)
    workspace = Workspace(spark, path)
    reported_offers = daily.read_reported_offers(workspace).join(
        workspace.ledger.read(), "account_id", "left"
    )
    return reported_offers.select(
        "run_date", "account_id", "avg_scores", "pred_proba", "claimed_date"
    )


def replay_daily_runs(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REPLAY_START,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Replay a series of daily runs, starting from an empty ledger, and return their offers."""
    return daily.replay_days(
        Inputs(spark, data_dir), Workspace.scratch(spark), first_day, last_day
    )
