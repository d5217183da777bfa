"""Import and export queries for event logs, matrices, lookup sheets, ledger files, reports and the model registry."""

from pyspark.sql import DataFrame, SparkSession

from giftloom.operators import event_log
from giftloom.operators.matrix import with_ratings
from giftloom.plans import upkeep
from giftloom.plans.purchases import (
    export_sparse,
    export_wide,
    load_purchase_matrix,
    rated_matrix,
)
from giftloom.plans.workspace import Workspace
from giftloom.sources.event_exports import stream_exports, write_exports
from giftloom.sources.inputs import Inputs
from giftloom.sources.wide_matrix import read_wide_cells, read_wide_matrix
from giftloom.streaming.landing import ExportLoader


def ingest_event_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event log as CSV, ingest the files into a partitioned table, and return per-partition totals."""
    folder = Workspace.scratch(spark).folder
    landing_path = (folder / "exports").path
    write_exports(Inputs(spark, data_dir)["game_events"], landing_path)
    return event_log.partition_totals(
        ExportLoader(folder).catch_up(stream_exports(spark, landing_path))
    )


def event_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null account IDs, duplicates, late rows and account skew for each event log partition."""
    return event_log.partition_quality(Inputs(spark, data_dir)["game_events"])


def load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue with one class per item, its outfit roll-up and whether it is excluded from offers."""
    return upkeep.load_catalogue(Inputs(spark, data_dir), Workspace.scratch(spark))


def load_gift_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gift map, deduplicated to one gift ID per numbered class label."""
    return upkeep.load_gift_map(Inputs(spark, data_dir), Workspace.scratch(spark))


def import_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each account's latest valid entry from the JSON ledger files."""
    return upkeep.import_ledger(Inputs(spark, data_dir), Workspace.scratch(spark))


def export_wide_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase matrix as a wide CSV table, and read each account's counts back."""
    _, accounts = read_wide_matrix(
        spark,
        export_wide(
            load_purchase_matrix(Inputs(spark, data_dir)), Workspace.scratch(spark)
        ),
    )
    return accounts


def import_wide_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide CSV table, and rebuild the matrix entries and their ratings from its files alone."""
    path = export_wide(
        load_purchase_matrix(Inputs(spark, data_dir)), Workspace.scratch(spark)
    )
    return with_ratings(read_wide_cells(spark, path))


def export_indexed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ratings as a sparse matrix with contiguous row, column and entry indices."""
    return export_sparse(
        rated_matrix(Inputs(spark, data_dir)), Workspace.scratch(spark)
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delivered offers as one JSON report per report time, and read them back."""
    reports = Workspace.scratch(spark).reports
    reports.publish(Inputs(spark, data_dir)["offer_log"].distinct())
    return reports.read()


def promote_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's latest version to Production and return the updated registry."""
    registry = upkeep.promote_latest_versions(
        Inputs(spark, data_dir), Workspace.scratch(spark)
    )
    return registry.select("run_id", "model_name", "version_no", "stage", "promoted")
