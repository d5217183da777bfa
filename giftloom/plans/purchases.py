"""Jobs that maintain the stored purchase matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom.errors import InvalidInputError
from giftloom.functions.entries import parse_entry_count
from giftloom.operators.matrix import (
    CELL_KEYS,
    filter_positive_totals,
    interaction_matrix,
    get_listed_purchases,
    build_matrix_and_rejections,
    build_matrix_for_accounts,
    filter_by_accounts,
    to_sparse,
    with_ratings,
)
from giftloom.operators.purchases import rejected_purchases
from giftloom.operators.sheets import clean_catalogue, with_item_class
from giftloom.plans.workspace import Workspace
from giftloom.sources import schemas
from giftloom.sources.folders import Folder
from giftloom.sources.inputs import Inputs
from giftloom.sources.stored import CommitLog, UpsertTable
from giftloom.sources.wide_matrix import read_wide_cells, write_wide_matrix


def read_catalogue(inputs: Inputs) -> DataFrame:
    """Read and clean the item catalogue."""
    return clean_catalogue(inputs["item_catalogue"])


def load_purchase_matrix(
    inputs: Inputs, accounts: DataFrame | None = None, without_excluded: bool = False
) -> DataFrame:
    """Load the purchase matrix, optionally filtering to ``accounts`` or dropping the excluded classes."""
    catalogue = read_catalogue(inputs)
    is_allowed = ~F.col("excluded")
    if inputs.matrix is None:
        events = inputs["game_events"]
        included_items = catalogue.filter(is_allowed) if without_excluded else catalogue
        if accounts is None:
            return interaction_matrix(events, included_items)
        return build_matrix_for_accounts(events, included_items, accounts)

    stored_matrix = _read_stored_matrix(Folder(inputs.spark, inputs.matrix), catalogue)
    cells = (
        stored_matrix
        if accounts is None
        else filter_by_accounts(stored_matrix, accounts)
    )
    return (
        with_item_class(cells, catalogue).filter(is_allowed)
        if without_excluded
        else cells
    ).select(*CELL_KEYS, "cnt")


def _read_stored_matrix(location: Folder, catalogue: DataFrame) -> DataFrame:
    if location.name.lower().endswith(".csv"):
        return filter_positive_totals(read_wide_cells(location.spark, location.path))
    stored_matrix = IncrementalMatrix(location, catalogue)
    if not stored_matrix.applied():
        raise InvalidInputError(f"there is no stored matrix at {location.path}")
    return stored_matrix.read()


def rated_matrix(inputs: Inputs, without_excluded: bool = False) -> DataFrame:
    """Load the purchase matrix and add each cell's rating."""
    return with_ratings(load_purchase_matrix(inputs, without_excluded=without_excluded))


def quarantine_purchases(
    inputs: Inputs, workspace: Workspace, strict: bool = False
) -> DataFrame:
    """Quarantine invalid purchase entries. If ``strict`` is set, a malformed count fails the job after the write."""
    return _write_quarantine(
        rejected_purchases(inputs["game_events"]), workspace, strict
    )


def prepare_training_matrix(
    inputs: Inputs,
    workspace: Workspace,
    strict: bool = False,
    without_excluded: bool = False,
) -> DataFrame:
    """Return the ``rated_matrix``. When building it from the event log, quarantine invalid entries in the same pass."""
    if inputs.matrix is not None:
        return rated_matrix(inputs, without_excluded)
    catalogue = read_catalogue(inputs)
    included_items = (
        catalogue.filter(~F.col("excluded")) if without_excluded else catalogue
    )
    matrix, rejections = build_matrix_and_rejections(
        inputs["game_events"], included_items
    )
    _write_quarantine(rejections, workspace, strict)
    return with_ratings(matrix)


def _write_quarantine(
    rejections: DataFrame, workspace: Workspace, strict: bool
) -> DataFrame:
    quarantined = workspace.save("rejected_purchases", rejections)
    if strict and (
        malformed := quarantined.filter(
            parse_entry_count(F.col("entry")).isNull()
        ).first()
    ):
        raise InvalidInputError(
            f"malformed count in the purchase entry {malformed.entry!r} at {malformed.event_time}"
        )
    return quarantined


def export_wide(matrix: DataFrame, workspace: Workspace) -> str:
    """Export ``matrix`` as a wide CSV table, superseding the previous export, and return its folder path."""
    export_log = CommitLog(workspace.folder / "wide_matrix")
    with export_log.committing("export") as staging_dir:
        write_wide_matrix(matrix, staging_dir.path)
    return export_log.latest().path


def sparse_export_log(workspace: Workspace) -> CommitLog:
    """Return the ``export_sparse`` commit log. Each commit holds the tables ``accounts``, ``items`` and ``entries``."""
    return CommitLog(workspace.folder / "sparse_matrix")


def export_sparse(cells: DataFrame, workspace: Workspace) -> DataFrame:
    """Export the indexed ratings together with both index maps, and return the stored ratings."""
    export_log = sparse_export_log(workspace)
    sparse_matrix = to_sparse(cells)
    with export_log.committing("export") as staging_dir:
        for name, table in sparse_matrix._asdict().items():
            table.write.parquet((staging_dir / name).path)
    return workspace.spark.read.schema(sparse_matrix.entries.schema).parquet(
        (export_log.latest() / "entries").path
    )


class IncrementalMatrix:
    """A stored matrix that ingests the event log in named batches, applying each exactly once.

    Non-positive totals are retained, since later purchases can increase them again.
    """

    def __init__(self, folder: Folder, catalogue: DataFrame):
        self.catalogue = catalogue
        schema = f"{schemas.MATRIX}, last_part_date date"
        merge_funcs = {"cnt": F.sum, "last_part_date": F.max}
        self.table = UpsertTable(folder, schema, CELL_KEYS, merge_funcs)

    def merge(self, batch_name: str, events: DataFrame) -> bool:
        """Upsert the purchases in ``events``, writing only the affected cells.

        If a batch with this name has already been applied, do nothing and return False.
        """
        cells = get_listed_purchases(events, self.catalogue).groupBy(CELL_KEYS)
        return self.table.upsert(
            cells.agg(
                F.sum("cnt").alias("cnt"), F.max("part_date").alias("last_part_date")
            ),
            batch_name,
        )

    def applied(self) -> list[str]:
        """Return the names of the batches merged so far, in order."""
        return self.table.tags()

    def read(self) -> DataFrame:
        """Read the cells with positive totals, each with the latest partition date of its purchases."""
        return filter_positive_totals(self.table.read())
