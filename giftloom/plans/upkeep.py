"""Maintenance jobs for the manually maintained sheets, legacy ledger files and the model registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.operators import sheets
from giftloom.operators.affinity import propose_classes
from giftloom.operators.ordering import add_row_index
from giftloom.operators.purchases import parse_purchases
from giftloom.operators.registry import promote_latest
from giftloom.plans.workspace import Workspace
from giftloom.runtime import cached
from giftloom.sources.csv_files import write_sheet
from giftloom.sources.inputs import Inputs
from giftloom.sources.ledger_files import (
    get_latest_entries,
    parse_ledger_files,
    write_ledger_json,
)
from giftloom.sources.stored import CommitLog


def load_catalogue(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Return the cleaned catalogue and save a report of its ignored and overridden lines."""
    sheet = inputs["item_catalogue"]
    workspace.save("unused_catalogue_lines", sheets.unused_catalogue_lines(sheet))
    return sheets.clean_catalogue(sheet)


def draft_catalogue(inputs: Inputs, workspace: Workspace) -> tuple[DataFrame, str]:
    """Propose a class for every unlisted item. Return the proposals and the path of a draft sheet that includes them."""
    catalogue = sheets.clean_catalogue(inputs["item_catalogue"])
    proposals = workspace.save(
        "class_proposals",
        propose_classes(parse_purchases(inputs["game_events"]), catalogue),
    )
    lines = catalogue.select("item", "fine_class").union(
        proposals.select("item", "proposed_class").dropna()
    )
    numbered_lines = add_row_index(lines, "place", "item").rows.selectExpr(
        "place + 1 AS line_no", *lines.columns
    )
    draft_log = CommitLog(workspace.folder / "catalogue_drafts")
    sheet_name = "item_catalogue"
    with draft_log.committing("draft") as staging_dir:
        write_sheet(
            numbered_lines, (staging_dir / f"{sheet_name}.csv").path, sheet_name
        )
    return proposals, (draft_log.latest() / f"{sheet_name}.csv").path


def load_gift_map(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Return the cleaned gift map and save a report of its ignored and overridden lines."""
    sheet = inputs["gift_map"]
    workspace.save("unused_gift_map_lines", sheets.unused_gift_map_lines(sheet))
    return sheets.clean_gift_map(sheet)


def import_ledger(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Merge the JSON ledger files into one table, quarantining unreadable files and invalid entries."""
    with cached(parse_ledger_files(inputs["ledger_files"])) as parsed:
        rejected = parsed.filter(F.col("cause").isNotNull()).select(
            "file_id", "key", "value", "cause"
        )
        workspace.save("rejected_ledger_entries", rejected)
        return workspace.save("imported_ledger", get_latest_entries(parsed))


def export_ledger(workspace: Workspace) -> str:
    """Export the workspace's ledger as JSON and return the folder path."""
    export_log = CommitLog(workspace.folder / "ledger_json")
    with export_log.committing("export") as staging_dir:
        write_ledger_json(workspace.ledger.read(), staging_dir.path)
    return export_log.latest().path


def promote_latest_versions(inputs: Inputs, workspace: Workspace) -> DataFrame:
    """Promote each registered model's latest version to Production and save the updated registry."""
    store = workspace.models(inputs.or_empty("model_versions"))
    updated_registry = promote_latest(store.registered())
    store.registry.replace(updated_registry, "promote-latest")
    return updated_registry
