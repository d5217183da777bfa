"""Versioned model storage and the registry that tracks the production version."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftloom import rules
from giftloom.errors import ModelNotFoundError
from giftloom.models.factors import FactorModel, FactorTables
from giftloom.operators.registry import ARCHIVED, PRODUCTION, version_no
from giftloom.runtime import create_local_df, run_concurrently
from giftloom.sources import schemas
from giftloom.sources.folders import Folder
from giftloom.sources.inputs import Inputs
from giftloom.sources.stored import SnapshotTable


class Recommender(NamedTuple):
    """The inputs to prediction: a model and the purchase matrix of items that players already own."""

    model: FactorModel
    matrix: DataFrame


def get_factor_tables(inputs: Inputs) -> FactorTables:
    """Return the account and item factor tables from ``inputs``."""
    return FactorTables(inputs["player_factors"], inputs["item_factors"])


class ModelStore:
    """Stores each model version in its own folder, with factors in the same format as the input tables.

    A version becomes visible only once fully written, and is served only after ``promote``. ``history`` is an
    existing registry that the store falls back to until it has written its own.
    """

    def __init__(
        self,
        folder: Folder,
        history: DataFrame | None = None,
        name: str = rules.MODEL_NAME,
    ):
        self.name = name
        self.versions = folder / name
        self.registry = SnapshotTable(folder / "registry", schemas.MODEL_VERSIONS)
        self._history = history

    def registered(self) -> DataFrame:
        """Return the current registry entries."""
        return (
            self.registry.read()
            if self._history is None or self.registry.latest()
            else self._history
        )

    def next_version(self) -> int:
        """Return the highest registered or stored version plus one."""
        stored = [
            int(folder.name.removeprefix("version="))
            for folder in self.versions.find("version=*")
        ]
        return max([self._highest(self.registered()) or 0, *stored]) + 1

    def save(
        self,
        model: FactorModel,
        matrix: DataFrame,
        metadata: Mapping[str, object],
        after: int | None = None,
    ) -> FactorModel:
        """Save ``model`` with its matrix and training metadata, and return the saved model.

        The model is assigned the next version that is also greater than ``after``, its parent version.
        """
        return self._write(
            max(self.next_version(), (after or 0) + 1), model, matrix, metadata
        )

    def adopt(self, models: Iterable[FactorModel], matrix: DataFrame) -> list[int]:
        """Import externally trained models under their own versions and promote the highest.

        Versions that are already stored are not overwritten. Returns all supplied versions in ascending order.
        """
        versions = []
        for model in models:
            if not self.has(model.version):
                self._write(model.version, model, matrix, {"algorithm": "supplied"})
            versions.append(model.version)
        if versions:
            self.promote(max(versions))
        return sorted(versions)

    def _write(
        self,
        version: int,
        model: FactorModel,
        matrix: DataFrame,
        metadata: Mapping[str, object],
    ) -> FactorModel:
        columns = (
            F.lit(version).cast("bigint").alias("model_version"),
            "features",
            "bias",
        )
        with self.location(version).creating() as staging:
            inputs = Inputs(staging.spark, staging.path)
            run_concurrently(
                staging.spark,
                lambda: model.accounts.select("account_id", *columns).write.parquet(
                    inputs.path("player_factors")
                ),
                lambda: model.items.select("item", *columns).write.parquet(
                    inputs.path("item_factors")
                ),
                lambda: matrix.select("account_id", "item", "cnt").write.parquet(
                    (staging / "matrix").path
                ),
            )
            staging.write_text(
                "model.json", json.dumps({**metadata, "rank": model.rank})
            )
        return self.load(version).model

    def has(self, version: int) -> bool:
        return self.location(version).exists()

    def notes(self, version: int) -> dict[str, object]:
        """Return the training metadata for ``version``."""
        return json.loads(self._existing(version).read_text("model.json"))

    def load(self, version: int) -> Recommender:
        """Load a stored model version and its training matrix."""
        folder = self._existing(version)
        model = get_factor_tables(Inputs(folder.spark, folder.path)).version(
            version, self.notes(version)["rank"]
        )
        return Recommender(
            model,
            folder.spark.read.schema(schemas.MATRIX).parquet((folder / "matrix").path),
        )

    def promote(self, version: int) -> None:
        """Atomically promote a stored version to Production. Higher Production versions are archived, not deleted."""
        self._existing(version)
        registry = self.registered()
        version_col = F.when(F.col("model_name") == self.name, version_no())
        last_run_id, is_registered = registry.agg(
            F.zeroifnull(F.max("run_id")), F.bool_or(version_col == version)
        ).first()
        is_superseded = (version_col > version) & (F.col("stage") == PRODUCTION)
        stage = (
            F.when(version_col == version, PRODUCTION)
            .when(is_superseded, ARCHIVED)
            .otherwise(F.col("stage"))
        )
        entries = (
            []
            if is_registered
            else [
                (last_run_id + 1, self.name, str(version), PRODUCTION, datetime.now())
            ]
        )
        entries_df = create_local_df(
            registry.sparkSession, entries, schemas.MODEL_VERSIONS
        )
        self.registry.replace(
            registry.withColumn("stage", stage).unionByName(entries_df),
            f"promote-{version}",
        )

    def in_use(self) -> int | None:
        """Return the highest version in Production, or None if there is none."""
        return self._highest(self.registered().filter(F.col("stage") == PRODUCTION))

    def production(self) -> Recommender:
        """Load the current Production version."""
        version = self.in_use()
        if version is None:
            raise ModelNotFoundError(f"no version of {self.name} is in {PRODUCTION}")
        return self.load(version)

    def _highest(self, registry: DataFrame) -> int | None:
        return (
            registry.filter(F.col("model_name") == self.name)
            .agg(F.max(version_no()))
            .first()[0]
        )

    def location(self, version: int) -> Folder:
        """Return the folder for ``version``."""
        return self.versions / f"version={version}"

    def _existing(self, version: int) -> Folder:
        if not self.has(version):
            raise ModelNotFoundError(
                f"version {version} of {self.name} is not stored in {self.versions.path}"
            )
        return self.location(version)
