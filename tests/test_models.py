import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from giftloom.errors import ConvergenceError
from giftloom.models import pairs
from giftloom.models.factors import FactorModel
from giftloom.models.fold_in import fold_in, fold_in_items
from giftloom.models.store import get_factor_tables
from giftloom.operators.matrix import with_holdout
from giftloom.plans.purchases import rated_matrix
from giftloom.runtime import create_local_df
from tests.support import collect_sorted_rows


class DenseModel:
    """Dense NumPy reference model, limited to accounts and items that have both factors and ratings."""

    def __init__(self, ratings_df, model):
        table = (
            ratings_df.toPandas()
            .pivot(index="account_id", columns="item", values="rating")
            .fillna(0)
        )
        accounts = (
            model.accounts.toPandas()
            .set_index("account_id")
            .reindex(table.index)
            .dropna()
        )
        items = model.items.toPandas().set_index("item").reindex(table.columns).dropna()
        self.ratings = table.loc[accounts.index, items.index].to_numpy()
        self.x = np.stack(accounts.features)
        self.x_bias = accounts.bias.to_numpy()
        self.y = np.stack(items.features)
        self.y_bias = items.bias.to_numpy()

    def scores(self):
        return self.x @ self.y.T + self.x_bias[:, None] + self.y_bias

    def slopes(self):
        return self.ratings - (1 + self.ratings) * np.exp(
            -np.logaddexp(0, -self.scores())
        )

    def account_objectives(self):
        log_likelihood = self.ratings * self.scores() - (
            1 + self.ratings
        ) * np.logaddexp(0, self.scores())
        return log_likelihood.sum(axis=1) - 0.05 * (self.x**2).sum(axis=1)

    def objective(self):
        return self.account_objectives().sum() - 0.05 * (self.y**2).sum()


@pytest.fixture(scope="module")
def cells(medium):
    return rated_matrix(medium)


@pytest.fixture
def two_tastes(spark):
    """Two clusters: even accounts buy most even items, odd accounts most odd items. One has only a zero rating."""
    purchases = [
        (a, i)
        for a in range(40)
        for i in range(12)
        if a % 2 == i % 2 and (a // 2 + i // 2) % 6
    ]
    rows = [
        (account - 5, f"item{item}", 1.0 - item / 24) for account, item in purchases
    ] + [(2**62, "item0", 0.0)]
    return create_local_df(spark, rows, "account_id bigint, item string, rating double")


@pytest.fixture
def use_tiles(setting, monkeypatch):
    """Return a function that forces tiling by lowering the broadcast limit below the size of twelve items."""

    def force_tiling():
        setting(pairs.MAX_ITEM_BYTES_KEY, 1000)
        monkeypatch.setattr(pairs, "ACCOUNTS_PER_TILE", 25)

    return force_tiling


def make_random_model(spark, accounts):
    rng = np.random.default_rng(0)

    def make_factors(key_ddl, keys):
        rows = [(key, list(rng.normal(size=2)), rng.normal()) for key in keys]
        return create_local_df(
            spark, rows, f"{key_ddl}, features array<double>, bias double"
        )

    return FactorModel(
        make_factors("account_id bigint", accounts),
        make_factors("item string", [f"item{n}" for n in range(13)]),
        2,
    )


def test_cells_are_routed_only_to_their_item_tile(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ITEMS_PER_TILE", 5)
    names = [f"item {i:02}" for i in range(30)]
    items = create_local_df(spark, [(name,) for name in names], "item string")
    history = [{"item": name} for name in names]
    accounts = create_local_df(
        spark, [(1, history)], "account_id long, cells array<struct<item: string>>"
    )

    def make_kernel(block):
        def report_received_items(batch):
            received = [
                cell["item"] for cells in batch["cells"].to_pylist() for cell in cells
            ]
            yield pa.record_batch(
                {
                    "item": received,
                    "at_home": np.isin(received, block["item"].to_pylist()),
                }
            )

        return report_received_items

    actual = pairs.map_tiles(
        accounts, items, 0, make_kernel, "item string, at_home boolean"
    )
    assert collect_sorted_rows(actual) == [(name, True) for name in names]


def test_tiled_fold_in_matches_broadcast(spark, two_tastes, use_tiles):
    model = make_random_model(spark, range(-5, 30))
    expected = fold_in(model, two_tastes).toPandas().sort_values("account_id")
    use_tiles()
    actual = fold_in(model, two_tastes).toPandas().sort_values("account_id")
    assert list(actual.account_id) == list(expected.account_id) == list(range(30, 35))
    assert np.allclose(actual[["bias", "objective"]], expected[["bias", "objective"]])
    assert np.allclose(np.stack(actual.features), np.stack(expected.features))


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_account_fold_in_maximizes_objective(request, tables):
    inputs = request.getfixturevalue(tables)
    model = get_factor_tables(inputs).newest()
    ratings_df = rated_matrix(inputs)
    folded = fold_in(model, ratings_df).checkpoint()
    dense = DenseModel(ratings_df, replace(model, accounts=folded))
    assert np.abs(dense.slopes() @ dense.y - 0.1 * dense.x).max() < 1e-4
    assert np.abs(dense.slopes().sum(axis=1)).max() < 1e-4
    accounts, counts, objectives = zip(
        *collect_sorted_rows(folded.select("account_id", "rated_items", "objective"))
    )
    assert list(counts) == list((dense.ratings > 0).sum(axis=1))
    assert list(objectives) == pytest.approx(dense.account_objectives())
    accounts_with_ratings = (
        ratings_df.where("rating > 0").join(model.items, "item").select("account_id")
    )
    new_accounts = accounts_with_ratings.subtract(model.accounts.select("account_id"))
    assert [(account,) for account in accounts] == collect_sorted_rows(new_accounts)


def test_fold_in_raises_when_not_converged(spark, two_tastes, use_tiles, monkeypatch):
    monkeypatch.setattr("giftloom.models.fold_in.MAX_STEPS", 1)
    model = make_random_model(spark, range(-5, 30))
    with pytest.raises(PythonException, match="not at their maximum"):
        fold_in(model, two_tastes).collect()
    use_tiles()
    with pytest.raises(ConvergenceError):
        fold_in(model, two_tastes)


def test_item_fold_in_maximizes_objective(spark, two_tastes):
    model = make_random_model(spark, [*range(-5, 30), 2**62, 99])
    folded = fold_in_items(
        replace(model, items=model.items.where("item > 'item1'")), two_tastes
    )
    dense = DenseModel(two_tastes, replace(model, items=folded))
    assert np.abs(dense.slopes().T @ dense.x - 0.1 * dense.y).max() < 1e-4
    assert np.abs(dense.slopes().sum(axis=0)).max() < 1e-4
    log_likelihood = dense.ratings * dense.scores() - (
        1 + dense.ratings
    ) * np.logaddexp(0, dense.scores())
    items, counts, objectives = zip(
        *collect_sorted_rows(folded.select("item", "rated_accounts", "objective"))
    )
    assert (items, counts) == (("item0", "item1"), (15, 14))
    assert list(objectives) == pytest.approx(
        log_likelihood.sum(axis=0) - 0.05 * (dense.y**2).sum(axis=1)
    )
