"""The factor model representation shared by all training algorithms."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FactorModel:
    """A latent factor model with ``features`` and a ``bias`` for each ``account_id`` and each ``item``.

    An account-item score is the dot product of the two feature vectors, of length ``rank``, plus both biases.
    ``version`` is None for an unsaved model.
    """

    accounts: DataFrame
    items: DataFrame
    rank: int
    version: int | None = None

    def without(self, *columns: str) -> "FactorModel":
        """Return a copy with ``columns`` dropped from both the account and item factors."""
        return replace(
            self, accounts=self.accounts.drop(*columns), items=self.items.drop(*columns)
        )

    def filled_from(self, other: "FactorModel") -> "FactorModel":
        """Return a copy with missing accounts and items filled in from ``other``."""
        accounts = self.accounts.unionByName(
            other.accounts.join(self.accounts, "account_id", "left_anti")
        )
        items = self.items.unionByName(
            other.items.join(self.items, "item", "left_anti")
        )
        return replace(self, accounts=accounts, items=items)

    def as_rows(self) -> DataFrame:
        """Union account and item factors into one DataFrame of ``side``, ``entity``, ``features`` and ``bias``."""
        accounts = self.accounts.select(
            F.lit("account"), F.col("account_id").cast("string"), "features", "bias"
        )
        items = self.items.select(F.lit("item"), "item", "features", "bias")
        return accounts.union(items).toDF("side", "entity", "features", "bias")


@dataclass(frozen=True)
class FactorTables:
    """Account and item factors for any number of model versions, keyed by ``model_version``."""

    accounts: DataFrame
    items: DataFrame

    def version(self, version: int | None, rank: int) -> FactorModel:
        """Return the model for ``version``, or an empty model if ``version`` is None."""
        is_version = F.col("model_version") == F.lit(version)
        accounts, items = (
            df.filter(is_version).drop("model_version")
            for df in (self.accounts, self.items)
        )
        return FactorModel(accounts, items, rank, version)

    def newest(self, below: int | None = None) -> FactorModel:
        """Return the latest model, optionally ``below`` a version, or an empty unversioned model if there is none."""
        items = (
            self.items
            if below is None
            else self.items.filter(F.col("model_version") < below)
        )
        latest = (
            items.select("model_version", F.size("features"))
            .orderBy(F.desc("model_version"))
            .first()
        )
        return self.version(*latest) if latest else self.version(None, 0)

    def all(self) -> Iterator[FactorModel]:
        """Iterate over all models that have item factors, in ascending version order."""
        ranks = self.items.groupBy("model_version").agg(F.max(F.size("features")))
        return (self.version(*row) for row in sorted(ranks.collect()))
