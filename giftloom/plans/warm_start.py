"""Warm-start training of an existing model on today's ratings."""

import json

from pyspark.sql import DataFrame

from giftloom.errors import ModelNotFoundError
from giftloom.models import logistic
from giftloom.models.ascent import FACTORS, TOTALS, Settings
from giftloom.models.factors import FactorModel
from giftloom.models.store import ModelStore
from giftloom.models.training import start_training
from giftloom.runtime import create_local_df
from giftloom.sources import schemas
from giftloom.sources.folders import Folder
from giftloom.sources.stored import CommitLog, SnapshotTable


class ResumableTrainingRun:
    """A training run that can be checkpointed after any iteration and resumed from its folder alone.

    The folder holds the ratings and, per checkpoint, the factors, AdaGrad accumulators and objective history.
    """

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.cells = SnapshotTable(folder / "cells", f"{schemas.MATRIX}, rating double")
        self.states = CommitLog(folder / "states")

    def start(
        self,
        model: FactorModel,
        ratings: DataFrame,
        stop_after: int,
        regularization: float = 0.1,
        learning_rate: float = 0.1,
    ) -> None:
        """Train for ``stop_after`` iterations on the accounts and items in both ``ratings`` and ``model``."""
        settings = Settings(model.rank, regularization, learning_rate)
        progress = {
            "continued_from": model.version,
            "settings": settings._asdict(),
            "objectives": [],
        }
        self._train(model, self.cells.replace(ratings), progress, stop_after)

    def resume(self, stop_after: int) -> None:
        """Resume from the latest checkpoint, with the same result as an uninterrupted run."""
        model, progress = self._last_stop()
        if stop_after >= len(progress["objectives"]):
            self._train(model, self.cells.read(), progress, stop_after)

    def objectives(self) -> DataFrame:
        """Return the objective after each iteration, where ``round_no`` 0 is the initial model."""
        _, progress = self._last_stop()
        return create_local_df(
            self.spark,
            enumerate(progress["objectives"]),
            "round_no int, objective double",
        )

    def finish(
        self, store: ModelStore, base_model: FactorModel | None = None
    ) -> FactorModel:
        """Save the latest checkpoint as a new version, filling in missing factors from ``base_model`` if given."""
        model, progress = self._last_stop()
        if base_model is not None:
            model = model.without(*TOTALS).filled_from(base_model)
        metadata = {**progress.pop("settings"), **progress}
        return store.save(
            model, self.cells.read(), metadata, after=progress["continued_from"]
        )

    def _train(
        self, model: FactorModel, ratings: DataFrame, progress: dict, stop_after: int
    ) -> None:
        settings = Settings(**progress["settings"])
        objectives = progress["objectives"]
        completed_iterations = max(len(objectives) - 1, 0)
        with start_training(
            ratings, logistic.slopes, settings, model=model
        ) as training:
            for iteration in range(len(objectives), stop_after + 1):
                objectives.append(
                    training.run_until(iteration - completed_iterations).objective(
                        logistic.likelihood
                    )
                )
            trained_model = training.model()
        with self.states.committing(f"after-{stop_after}") as staging_dir:
            trained_model.accounts.write.parquet((staging_dir / "accounts").path)
            trained_model.items.write.parquet((staging_dir / "items").path)
            staging_dir.write_text("progress.json", json.dumps(progress))

    def _last_stop(self) -> tuple[FactorModel, dict]:
        checkpoint = self.states.latest()
        if checkpoint is None:
            raise ModelNotFoundError(
                f"no training has been started in {self.states.folder.parent.path}"
            )
        progress = json.loads(checkpoint.read_text("progress.json"))
        accounts = self.spark.read.schema(f"account_id bigint, {FACTORS}").parquet(
            (checkpoint / "accounts").path
        )
        items = self.spark.read.schema(f"item string, {FACTORS}").parquet(
            (checkpoint / "items").path
        )
        return FactorModel(accounts, items, progress["settings"]["factors"]), progress
