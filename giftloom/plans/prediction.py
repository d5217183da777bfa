"""The prediction job: publish a report of three gifts per account, and only then start the accounts' cooldown."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.errors import ModelNotFoundError
from giftloom.functions.times import timestamp_ntz_literal
from giftloom.models.factors import FactorTables
from giftloom.models.store import ModelStore, Recommender
from giftloom.operators.ledger import add_offers
from giftloom.operators.matrix import filter_by_accounts
from giftloom.operators.offers import DEFAULT_OPTIONS, OfferOptions, build_offers
from giftloom.operators.scoring import select_allowed_picks
from giftloom.operators.sheets import clean_gift_map
from giftloom.plans.candidates import read_current_ledger
from giftloom.plans.purchases import read_catalogue, load_purchase_matrix
from giftloom.plans.workspace import JobStatus, Workspace
from giftloom.runtime import run_concurrently
from giftloom.sources.inputs import Inputs
from giftloom.sources.reports import format_path_timestamp
from giftloom.sources.stored import SnapshotTable

JOB_NAME = "prediction"
OFFERS_SCHEMA = (
    "account_id bigint, gifts_id array<string>, picked_items array<string>, "
    "avg_scores double, pred_proba string, ab_group string"
)

# Loads a model and the purchase matrix for the given accounts, or for all accounts if None.
ModelSource = Callable[[Inputs, Workspace, DataFrame | None], Recommender]
DeliveryCallback = Callable[[DataFrame], None]


def supplied_model(
    inputs: Inputs, workspace: Workspace, accounts: DataFrame | None = None
) -> Recommender:
    """Load the latest model version from the input factor tables, with the current purchase matrix."""
    model = FactorTables(
        inputs.or_empty("player_factors"), inputs.or_empty("item_factors")
    ).newest()
    if model.version is None:
        raise ModelNotFoundError(
            f"there are no item factors at {inputs.path('item_factors')}"
        )
    return Recommender(model, load_purchase_matrix(inputs, accounts))


def promoted_model(
    inputs: Inputs, workspace: Workspace, accounts: DataFrame | None = None
) -> Recommender:
    """Load the workspace's Production model version, with its training matrix."""
    return stored_model_source()(inputs, workspace, accounts)


def stored_model_source(
    version: int | None = None, store: ModelStore | None = None
) -> ModelSource:
    """Return a loader for ``version`` (default: Production) from ``store`` or the workspace, without promoting it."""

    def load_model(
        inputs: Inputs, workspace: Workspace, accounts: DataFrame | None
    ) -> Recommender:
        model_store = store or workspace.models()
        model, matrix = (
            model_store.production() if version is None else model_store.load(version)
        )
        return Recommender(
            model, matrix if accounts is None else filter_by_accounts(matrix, accounts)
        )

    return load_model


def predict(
    inputs: Inputs,
    workspace: Workspace,
    accounts: DataFrame,
    report_time: datetime,
    model: ModelSource = supplied_model,
    options: OfferOptions = DEFAULT_OPTIONS,
    deliver: DeliveryCallback | None = None,
) -> JobStatus:
    """Generate gift offers for the ``accounts`` that the model can serve. Eligibility is not checked.

    The report is published, passed to ``deliver``, and committed to the ledger, in that order, so no account
    enters cooldown without a gift. A rerun with the same ``report_time`` resumes from the published report.
    The job fails if the model is missing or the report is empty.
    """
    with workspace.recording_failure(JOB_NAME):
        if not workspace.reports.has(report_time):
            try:
                recommender = model(inputs, workspace, accounts)
            except ModelNotFoundError as error:
                return workspace.record(
                    JobStatus(JOB_NAME, succeeded=False, detail=str(error))
                )
            offers = offer_table(workspace, report_time).replace(
                _generate_offers(inputs, recommender, options)
            )
            workspace.reports.publish(
                offers.withColumn("report_time", timestamp_ntz_literal(report_time))
            )
        if not workspace.reports.has(report_time):
            return workspace.record(
                JobStatus(JOB_NAME, succeeded=False, detail="the report is empty")
            )

        report = commit_report(inputs, workspace, report_time, deliver)
        account_ids = accounts.select("account_id").dropna().distinct()
        served_count, requested_count = run_concurrently(
            workspace.spark, report.count, account_ids.count
        )
    detail = (
        f"{requested_count - served_count} of {requested_count} accounts had no pick"
    )
    return workspace.record(
        JobStatus(
            JOB_NAME,
            True,
            served_count,
            detail,
            workspace.reports.location(report_time).path,
        )
    )


def commit_report(
    inputs: Inputs,
    workspace: Workspace,
    report_time: datetime,
    deliver: DeliveryCallback | None,
) -> DataFrame:
    """Deliver a published report and start its accounts' cooldown, unless already committed. Return the report."""
    report = workspace.reports.read(report_time)
    tag = offers_tag(report_time)
    if not workspace.ledger.has(tag):
        if deliver:
            deliver(report)
        offered_accounts = report.select(F.col("account_id").cast("bigint"))
        workspace.ledger.replace(
            add_offers(read_current_ledger(inputs, workspace), offered_accounts), tag
        )
    return report


def offers_tag(report_time: datetime) -> str:
    """Return the ledger commit tag for the offers reported at ``report_time``."""
    return f"offers-{format_path_timestamp(report_time)}"


def offer_table(workspace: Workspace, report_time: datetime) -> SnapshotTable:
    """Return a report's underlying offers table, including the picked items that the report omits."""
    return SnapshotTable(
        workspace.folder / "offers" / format_path_timestamp(report_time), OFFERS_SCHEMA
    )


def _generate_offers(
    inputs: Inputs, recommender: Recommender, options: OfferOptions
) -> DataFrame:
    catalogue = read_catalogue(inputs)
    return build_offers(
        select_allowed_picks(*recommender, catalogue),
        catalogue,
        clean_gift_map(inputs["gift_map"]),
        options,
    )
