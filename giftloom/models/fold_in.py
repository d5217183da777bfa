"""Fold new accounts or items into a trained logistic model.

With the item factors fixed, each account's objective is concave and independent of the others, so Newton's method
finds its maximum. If the items are small enough to broadcast, the whole optimization runs in a single pass.
Otherwise, each iteration is a pass over tiles. Items are solved the same way with the account factors fixed, but
every account contributes to an item's objective, so each iteration is a pass over the accounts.

The ``search`` column packs the solver state into one array: the best objective value so far, the expected gain of
the next step, the best weights so far (features, then bias), and the next step.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom.errors import ConvergenceError
from giftloom.functions.vectors import array_sum, elementwise_sum
from giftloom.models import arrays, logistic
from giftloom.models.arrays import ITEMS, Rows
from giftloom.models.factors import FactorModel
from giftloom.models.pairs import (
    Kernel,
    collect_items_if_broadcastable,
    map_accounts,
    map_pairs,
    map_tiles,
)
from giftloom.operators.matrix import (
    build_account_histories,
    get_distinct_items,
    filter_by_accounts,
    filter_rated,
)
from giftloom.runtime import broadcast_if_small, materialize

VALUE, GAIN, WEIGHTS = 0, 1, 2
MAX_STEPS = 2000
TOLERANCE = 1e-12
ROWS_PER_MATMUL = 512
TERMS_SCHEMA = "terms array<double>"


def fold_in(
    model: FactorModel,
    cells: DataFrame,
    regularization: float = logistic.SETTINGS.regularization,
) -> DataFrame:
    """Return the optimal factors and ``objective`` for each new account that rated an item in ``model``.

    Only model items that appear in ``cells`` contribute to the objective.
    """
    items = materialize(get_distinct_items(cells).join(model.items, "item"))
    ratings = filter_rated(cells).join(broadcast_if_small(items.select("item")), "item")
    accounts = build_account_histories(ratings, "rating").join(
        model.accounts, "account_id", "left_anti"
    )
    # An initial bias of log(total rating) minus this offset keeps expected purchases at or below that total.
    bias_offset = items.select(F.max("bias") + F.log(F.count("*"))).scalar()
    states = accounts.withColumn(
        "search",
        _initial_solver_state(
            F.log(array_sum("cells.rating")) - bias_offset, model.rank
        ),
    )
    local_items = collect_items_if_broadcastable(items, model.rank)
    if local_items is None:
        tiled_terms = partial(
            map_tiles,
            items=items,
            rank=model.rank,
            make_kernel=lambda block: _FixedItemFactors(block).partial_terms,
        )
        solved = _solve_in_passes(
            states,
            partial(tiled_terms, schema=f"account_id bigint, {TERMS_SCHEMA}"),
            regularization,
        )
    else:
        solved = map_accounts(
            states,
            partial(
                _FixedItemFactors(local_items).solve, regularization=regularization
            ),
            states.schema,
        )
    return solved.select(
        "account_id",
        F.size("cells").cast("bigint").alias("rated_items"),
        *_solution_columns(model.rank),
    )


def fold_in_items(
    model: FactorModel,
    cells: DataFrame,
    regularization: float = logistic.SETTINGS.regularization,
) -> DataFrame:
    """Return the optimal factors and ``objective`` for each new item rated by an account in ``model``.

    The objective covers exactly the model accounts that appear in ``cells``, whether or not they bought the item.
    """
    new_items = broadcast_if_small(
        get_distinct_items(cells).join(model.items, "item", "left_anti")
    )
    ratings = build_account_histories(
        filter_rated(cells).join(new_items, "item"), "rating"
    )
    accounts = materialize(
        filter_by_accounts(model.accounts, cells).join(ratings, "account_id", "left")
    )
    max_bias = accounts.agg(F.zeroifnull(F.max("bias"))).first()[0]
    log_exposure = accounts.select(
        max_bias + F.log(F.sum(F.exp(F.col("bias") - max_bias)))
    ).scalar()
    states = (
        accounts.select(F.inline("cells"))
        .groupBy("item")
        .agg(F.count("*").alias("rated_accounts"), F.sum("rating").alias("total"))
        .withColumn(
            "search", _initial_solver_state(F.log("total") - log_exposure, model.rank)
        )
    )

    def compute_partial_terms(items: DataFrame) -> DataFrame:
        # Pass a larger effective rank so that the memory budget covers each item's gradient and Hessian terms.
        return map_pairs(
            accounts,
            items,
            (model.rank + 2) ** 2,
            _make_item_terms_kernel,
            f"item string, {TERMS_SCHEMA}",
        ).rows

    solved = _solve_in_passes(states, compute_partial_terms, regularization)
    return solved.select("item", "rated_accounts", *_solution_columns(model.rank))


def _initial_solver_state(bias: Column, rank: int) -> Column:
    value_and_gain = F.array(F.lit(float("-inf")), F.lit(1.0))
    return F.concat(
        value_and_gain,
        F.array_repeat(F.lit(0.0), rank),
        F.array(bias),
        F.array_repeat(F.lit(0.0), rank + 1),
    )


def _solution_columns(rank: int) -> list[Column]:
    state = F.col("search")
    features = F.slice(state, WEIGHTS + 1, rank)
    return [
        features.alias("features"),
        state[WEIGHTS + rank].alias("bias"),
        state[VALUE].alias("objective"),
    ]


def _solve_in_passes(
    states: DataFrame,
    compute_partial_terms: Callable[[DataFrame], DataFrame],
    regularization: float,
) -> DataFrame:
    """Iterate ``states`` to convergence, summing partial terms by key on each pass. The first column is the key."""

    @F.arrow_udf("array<double>")
    def update_state(state: pa.Array, terms: pa.Array) -> pa.Array:
        return arrays.from_matrix(
            _line_search_step(
                arrays.to_matrix(state), arrays.to_matrix(terms), regularization
            )
        )

    is_unconverged = F.col("search")[GAIN] > TOLERANCE
    key = states.columns[0]
    for _ in range(MAX_STEPS):
        states = materialize(states.hint("rebalance"))
        unconverged = states.filter(is_unconverged)
        if unconverged.isEmpty():
            return states
        terms = (
            compute_partial_terms(unconverged)
            .groupBy(key)
            .agg(elementwise_sum("terms").alias("terms"))
        )
        updated = unconverged.join(terms, key).withColumn(
            "search", update_state("search", "terms")
        )
        states = states.filter(~is_unconverged).unionByName(updated.drop("terms"))
    raise ConvergenceError(
        f"some factors were not at their maximum after {MAX_STEPS} steps"
    )


def _make_item_terms_kernel(items: pa.Table) -> Kernel:
    item_names = arrays.column(items, "item")
    states = arrays.to_matrix(arrays.column(items, "search"))

    def compute_terms(block: Rows) -> np.ndarray:
        return _FixedFactors(block).terms(states, _dense_ratings(block, item_names).T)

    def kernel(accounts: Rows) -> Iterator[pa.RecordBatch]:
        if accounts.num_rows:
            terms = sum(
                map(
                    compute_terms,
                    arrays.slices(accounts, arrays.accounts_per_block(len(item_names))),
                )
            )
            yield pa.record_batch(
                {"item": item_names, "terms": arrays.from_matrix(terms)}
            )

    return kernel


def _dense_ratings(accounts: Rows, item_names: pa.Array) -> np.ndarray:
    flat_indices, cells = arrays.locate_cells(accounts, item_names)
    ratings = np.zeros((accounts.num_rows, len(item_names)))
    ratings.put(flat_indices, cells.field("rating").to_numpy())
    return ratings


def _trial_weights(states: np.ndarray) -> np.ndarray:
    weights, step = np.hsplit(states[:, WEIGHTS:], 2)
    return weights + step


def _unpack_symmetric(upper_triangles: np.ndarray, dim: int) -> np.ndarray:
    indices = np.zeros((dim, dim), int)
    indices[np.triu_indices(dim)] = np.arange(upper_triangles.shape[1])
    return upper_triangles.take(np.maximum(indices, indices.T), axis=1)


def _line_search_step(
    states: np.ndarray, terms: np.ndarray, regularization: float
) -> np.ndarray:
    """Accept the trial weights where they satisfy the Armijo condition; otherwise backtrack by halving the step."""
    trial = _trial_weights(states)
    dim = trial.shape[1]
    penalties = np.r_[np.full(dim - 1, regularization), 0.0]
    objective = terms[:, 0] - 0.5 * trial**2 @ penalties
    gradient = terms[:, 1 : dim + 1] - trial * penalties
    neg_hessian = _unpack_symmetric(terms[:, dim + 1 :], dim) + np.diag(
        penalties + TOLERANCE
    )
    step = np.linalg.solve(neg_hessian, gradient[..., None])[..., 0]
    accepted = np.c_[objective, (step * gradient).sum(axis=1), trial, step]
    backtracked = states * np.r_[1, 0.5, np.ones(dim), np.full(dim, 0.5)]
    return np.where(
        (objective > states[:, VALUE] + 0.1 * states[:, GAIN])[:, None],
        accepted,
        backtracked,
    )


class _FixedFactors:
    """A task-local copy of some or all of the factors that are held fixed."""

    def __init__(self, factors: Rows):
        vectors = arrays.to_vectors(factors, ITEMS)
        self.design = vectors[:, :-1]
        self.offsets = vectors[:, -1]

    def terms(self, states: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        """Return the log-likelihood, gradient and packed negative Hessian at each state's trial weights."""
        scores = _trial_weights(states) @ self.design.T + self.offsets
        probs = arrays.sigmoid(scores)
        log_likelihood = (
            ratings * scores - (1 + ratings) * arrays.softplus(scores)
        ).sum(axis=1)
        gradient = (ratings - (1 + ratings) * probs) @ self.design
        return np.c_[
            log_likelihood,
            gradient,
            self._curvature((1 + ratings) * probs * (1 - probs)),
        ]

    def _curvature(self, weights: np.ndarray) -> np.ndarray:
        """Return the upper triangle of the weighted Gram matrix of the design matrix for each solver state."""
        rows, columns = np.triu_indices(self.design.shape[1])
        chunks = [
            slice(start, start + ROWS_PER_MATMUL)
            for start in range(0, len(self.design), ROWS_PER_MATMUL)
        ]
        return sum(
            weights[:, chunk] @ (self.design[chunk, rows] * self.design[chunk, columns])
            for chunk in chunks
        )


class _FixedItemFactors(_FixedFactors):
    """Fixed item factors used to solve for account factors."""

    def __init__(self, items: pa.Table):
        super().__init__(items)
        self.names = arrays.column(items, "item")

    def solve(
        self, accounts: pa.RecordBatch, regularization: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``accounts`` with converged solver states. Assumes this instance holds all the items."""
        for block, states, ratings in self._blocks(accounts):
            for _ in range(MAX_STEPS):
                active = np.flatnonzero(states[:, GAIN] > TOLERANCE)
                if not len(active):
                    break
                states[active] = _line_search_step(
                    states[active],
                    self.terms(states[active], ratings[active]),
                    regularization,
                )
            else:
                raise ConvergenceError(
                    f"some factors were not at their maximum after {MAX_STEPS} steps"
                )
            yield block.drop_columns("search").append_column(
                "search", arrays.from_matrix(states)
            )

    def partial_terms(self, accounts: Rows) -> Iterator[pa.RecordBatch]:
        """Yield these items' contribution to each account's log-likelihood, gradient and negative Hessian."""
        for block, states, ratings in self._blocks(accounts):
            terms = arrays.from_matrix(self.terms(states, ratings))
            yield pa.record_batch(
                {"account_id": arrays.column(block, "account_id"), "terms": terms}
            )

    def _blocks(self, accounts: Rows) -> Iterator[tuple[Rows, np.ndarray, np.ndarray]]:
        item_count, dim = self.design.shape
        for block in arrays.slices(
            accounts, arrays.accounts_per_block(max(item_count, dim**2))
        ):
            yield block, arrays.to_matrix(
                arrays.column(block, "search")
            ), _dense_ratings(block, self.names)
