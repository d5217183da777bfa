"""The daily run and the multi-day backfill."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.errors import OutOfOrderRunError
from giftloom.operators.cycles import get_logins_in_run_windows, simulate_daily_offers
from giftloom.operators.ledger import filter_unexpired
from giftloom.operators.offers import DEFAULT_OPTIONS, OfferOptions
from giftloom.operators.scoring import select_allowed_picks
from giftloom.plans import prediction
from giftloom.plans.candidates import build_candidates, candidate_list_path, refresh_tag
from giftloom.plans.prediction import (
    DeliveryCallback,
    ModelSource,
    offers_tag,
    supplied_model,
)
from giftloom.plans.purchases import read_catalogue
from giftloom.plans.workspace import JobStatus, Workspace
from giftloom.runtime import materialize
from giftloom.sources.csv_files import read_accounts
from giftloom.sources.folders import Folder
from giftloom.sources.inputs import Inputs

RUN_TIME = time(10)


def run_day(
    inputs: Inputs,
    workspace: Workspace,
    as_of: datetime,
    model: ModelSource = supplied_model,
    options: OfferOptions = DEFAULT_OPTIONS,
    deliver: DeliveryCallback | None = None,
) -> tuple[JobStatus, JobStatus]:
    """Select the day's candidates, generate their offers, and return the status of both stages.

    Runs are idempotent per day. A rerun at any hour resumes the first attempt from its stored state, and is a
    no-op if that attempt finished. Days run in order to prevent duplicate offers: a report that the previous
    run left uncommitted is committed first, and an unfinished day cannot run after a later one.
    """
    last_run = _get_last_run_time(workspace) or as_of
    if last_run.date() > as_of.date() and not _is_finished(workspace, as_of.date()):
        raise OutOfOrderRunError(
            f"the run of {as_of.date()} cannot follow that of {last_run.date()}"
        )
    if last_run.date() < as_of.date() and workspace.reports.has(last_run):
        with workspace.recording_failure(prediction.JOB_NAME):
            prediction.commit_report(inputs, workspace, last_run, deliver)

    as_of = _get_or_record_run_time(workspace, as_of)
    candidate_status = build_candidates(inputs, workspace, as_of)
    if not candidate_status.succeeded:
        return candidate_status, workspace.record(
            JobStatus(
                prediction.JOB_NAME, succeeded=False, detail=candidate_status.detail
            )
        )
    accounts = read_accounts(workspace.spark, candidate_list_path(workspace, as_of))
    return candidate_status, prediction.predict(
        inputs, workspace, accounts, as_of, model, options, deliver
    )


def _runs_folder(workspace: Workspace) -> Folder:
    """Return the run metadata folder, where one file per day holds the ``as_of`` of that day's first attempt."""
    return workspace.folder / "runs"


def _get_last_run_time(
    workspace: Workspace, day: date | None = None
) -> datetime | None:
    files = _runs_folder(workspace).find(f"{day or '*'}.txt")
    return (
        datetime.fromisoformat(_runs_folder(workspace).read_text(files[-1].name))
        if files
        else None
    )


def _is_finished(workspace: Workspace, day: date) -> bool:
    run_time = _get_last_run_time(workspace, day)
    return run_time is not None and workspace.ledger.has(offers_tag(run_time))


def _get_or_record_run_time(workspace: Workspace, as_of: datetime) -> datetime:
    if run_time := _get_last_run_time(workspace, as_of.date()):
        return run_time
    _runs_folder(workspace).write_text(f"{as_of.date()}.txt", as_of.isoformat())
    return as_of


def read_reported_offers(
    workspace: Workspace, as_of: datetime | None = None
) -> DataFrame:
    """Read the reported offers for one run, or for all runs, each with its ``run_date``."""
    run_date = F.date_from_unix_date(F.floor(F.col("ts") / 86_400).cast("int"))
    report = workspace.reports.read(as_of)
    return report.withColumns(
        {"run_date": run_date, "account_id": F.col("account_id").cast("bigint")}
    )


def build_daily_summary(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Return the ledger snapshot after the run at ``as_of``, with each entry's status and offer details for that run."""
    refresh_commit = refresh_tag(as_of)
    offers_commit = offers_tag(as_of)
    snapshot = workspace.ledger.read(
        offers_commit if workspace.ledger.has(offers_commit) else refresh_commit
    ).drop("status")
    return (
        snapshot.join(
            workspace.ledger.read(refresh_commit).select("account_id", "status"),
            "account_id",
            "left",
        )
        .fillna("offered", "status")
        .join(read_reported_offers(workspace, as_of), "account_id", "left")
        .select("account_id", "claimed_date", "status", "avg_scores", "pred_proba")
    )


def replay_days(
    inputs: Inputs,
    workspace: Workspace,
    start_date: date,
    end_date: date,
    run_time: time = RUN_TIME,
    model: ModelSource = supplied_model,
) -> DataFrame:
    """Backfill the offers that daily runs would have made, in a single pass starting from an empty ledger.

    The offers are partitioned by run date, and the final ledger is saved separately from the live one.
    """
    if end_date < start_date:
        raise ValueError(f"the last day, {end_date}, is before the first, {start_date}")
    first_run, last_run = (
        datetime.combine(day, run_time) for day in (start_date, end_date)
    )
    active_accounts = materialize(
        get_logins_in_run_windows(inputs["game_events"], first_run, last_run)
        .select("account_id")
        .distinct()
    )
    servable = select_allowed_picks(
        *model(inputs, workspace, active_accounts), read_catalogue(inputs)
    )
    offers = simulate_daily_offers(
        inputs["game_events"], inputs["players"], servable, first_run, last_run
    ).select(
        "account_id",
        F.to_date("offer_time").alias("run_date"),
        "offer_no",
        F.to_date("claim_time").alias("claimed_date"),
    )
    saved_offers = workspace.save("replayed_offers", offers, "run_date")
    ledger_entries = saved_offers.groupBy("account_id").agg(
        F.max_by("claimed_date", "offer_no").alias("claimed_date")
    )
    workspace.save("replayed_ledger", filter_unexpired(ledger_entries, last_run))
    return saved_offers
