"""The candidate job: refresh the ledger and list the players who are eligible for an offer."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.operators import audience, ledger
from giftloom.plans.workspace import JobStatus, Workspace
from giftloom.runtime import materialize
from giftloom.sources.csv_files import write_accounts
from giftloom.sources.folders import Folder
from giftloom.sources.inputs import Inputs
from giftloom.sources.reports import format_path_timestamp

JOB_NAME = "candidates"
CANDIDATES_SCHEMA = "account_id bigint, login_date date"


def read_current_ledger(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Read the workspace's ledger, falling back to the input table. A missing input table is treated as empty."""
    return (
        workspace.ledger.read()
        if workspace.ledger.latest()
        else inputs.or_empty("cooldown_ledger")
    )


def refresh_tag(as_of: datetime) -> str:
    """Return the ledger commit tag for the refresh at ``as_of``."""
    return f"refresh-{format_path_timestamp(as_of)}"


def refresh_ledger(
    inputs: Inputs, workspace: Workspace, active_accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Refresh the ledger at ``as_of``, commit it, and return it.

    The refresh runs only once per ``as_of``. Repeating it after the offers are made would count the logins that
    qualified for those offers as claims too.
    """
    tag = refresh_tag(as_of)
    if not workspace.ledger.has(tag):
        workspace.ledger.replace(
            ledger.refresh(
                read_current_ledger(inputs, workspace), active_accounts, as_of
            ),
            tag,
        )
    return workspace.ledger.read(tag)


def build_candidates(
    inputs: Inputs, workspace: Workspace, as_of: datetime
) -> JobStatus:
    """Write the refreshed ledger and the candidates at ``as_of``. The job fails if there are no candidates.

    Device clock skew can put a login in a partition earlier than its event time, so all logins are scanned.
    """
    with workspace.recording_failure(JOB_NAME):
        folder = _candidates_folder(workspace, as_of)
        if not folder.exists():
            players = inputs["players"]
            events = inputs["game_events"]
            logged_in = materialize(
                audience.summarize_activity(events, as_of).filter(
                    F.col("login_date").isNotNull()
                )
            )
            cooldown_ledger = refresh_ledger(
                inputs, workspace, audience.tenured(logged_in, players), as_of
            )
            with folder.creating() as staging_dir:
                audience.candidates(logged_in, players, cooldown_ledger).write.parquet(
                    (staging_dir / "table").path
                )
                write_accounts(
                    _read_candidates_table(staging_dir),
                    (staging_dir / "accounts.csv").path,
                )
        count = _read_candidates_table(folder).count()
    if not count:
        return workspace.record(
            JobStatus(JOB_NAME, succeeded=False, detail="there are no candidates")
        )
    return workspace.record(
        JobStatus(
            JOB_NAME,
            succeeded=True,
            rows=count,
            location=candidate_list_path(workspace, as_of),
        )
    )


def read_candidates(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Read the stored candidates for ``as_of``, each with its ``login_date``."""
    return _read_candidates_table(_candidates_folder(workspace, as_of))


def candidate_list_path(workspace: Workspace, as_of: datetime) -> str:
    """Return the path of the single-column candidate CSV used as input to the prediction job."""
    return (_candidates_folder(workspace, as_of) / "accounts.csv").path


def _candidates_folder(workspace: Workspace, as_of: datetime) -> Folder:
    return workspace.outputs / "candidates" / f"as_of={format_path_timestamp(as_of)}"


def _read_candidates_table(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(CANDIDATES_SCHEMA).parquet((folder / "table").path)
