"""Path resolution and loading for the jobs' input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from giftloom.runtime import create_local_df
from giftloom.sources import csv_files, ledger_files, schemas
from giftloom.sources.folders import Folder


@dataclass(frozen=True)
class Inputs:
    """Reads each input table from ``<folder>/<name>.parquet``, unless ``locations`` overrides the path.

    A location is a Parquet file or directory, optionally partitioned. The two manually maintained sheets and the
    score requests also accept a ``.csv`` path. The ledger and its historical files also accept a ``.json``
    path.

    ``matrix`` is the path of a precomputed purchase matrix, which avoids re-aggregating the full event log: either
    the directory of an incrementally maintained matrix, or a wide-format ``.csv`` table.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)
    matrix: str | None = None

    def __post_init__(self) -> None:
        if unknown_tables := self.locations.keys() - schemas.INPUT_TABLES.keys():
            raise ValueError(
                f"no such input table: {', '.join(sorted(unknown_tables))}"
            )

    def path(self, name: str) -> str:
        return self.locations.get(name, f"{self.folder}/{name}.parquet")

    def location(self, name: str) -> Folder:
        return Folder(self.spark, self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        path = self.path(name)
        schema = schemas.INPUT_TABLES[name]
        match path.rpartition(".")[2].lower(), name:
            case "csv", "score_requests":
                return csv_files.read_accounts(self.spark, path)
            case "csv", "item_catalogue" | "gift_map":
                return csv_files.read_sheet(self.spark, path, name)
            case "json", "ledger_files":
                return ledger_files.read_ledger_files(self.spark, path)
            case "json", "cooldown_ledger":
                return ledger_files.read_ledger_json(self.spark, path)
            case "csv" | "json" as file_format, _:
                raise ValueError(f"{name} cannot be read from {file_format.upper()}")
        return (
            self.spark.read.schema(schema)
            .parquet(path)
            .select(StructType.fromDDL(schema).names)
        )

    def or_empty(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if its path does not exist. Other read errors propagate."""
        location = self.location(name)
        if location.exists() or location.parent.find(location.name):
            return self[name]
        return create_local_df(self.spark, [], schemas.INPUT_TABLES[name])
