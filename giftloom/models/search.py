"""Exact and approximate top-k search over unseen items for a batch of accounts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from giftloom.models import arrays
from giftloom.models.arrays import ACCOUNTS, ITEMS, Rows

# Approximate search uses large blocks to amortize each cluster probe over many accounts.
VALUES_PER_CLUSTERED_BLOCK = 2**22

# Scored account-item pairs as three parallel arrays: account indices, item indices and scores.
SearchResults = tuple[np.ndarray, np.ndarray, np.ndarray]


class ExactSearch:
    """Brute-force search that scores every item and returns each account's top ``depth`` unseen items.

    Each result includes the metadata columns of ``items`` and its ``score``. If ``enough`` is set, a shortlist is
    truncated once it has that many items not marked ``excluded``, since lower-ranked items can never be selected.
    """

    def __init__(self, items: pa.Table, depth: int, enough: int | None = None):
        self.names = arrays.column(items, "item")
        self.vectors = arrays.to_vectors(items, ITEMS)
        self.details = (
            items.drop_columns(["features", "bias"]).combine_chunks().to_batches()[0]
        )
        self.depth = min(depth, items.num_rows)
        self.enough = enough
        self.accounts_per_block = arrays.accounts_per_block(items.num_rows)
        self.twins, self.originals = _find_duplicate_rows(self.vectors)

    def __call__(self, accounts: Rows) -> Iterator[pa.RecordBatch]:
        for block in arrays.slices(accounts, self.accounts_per_block):
            seen, _ = arrays.locate_cells(block, self.names)
            item_indices, scores = self.search(arrays.to_vectors(block, ACCOUNTS), seen)
            shortlists = self._to_lists(item_indices, scores)
            yield pa.record_batch(
                [arrays.column(block, "account_id"), shortlists],
                ["account_id", "shortlist"],
            )

    def search(
        self, accounts: np.ndarray, seen: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each account's top-k item indices and scores. Unfilled slots have a score of ``-inf``."""
        scores = accounts @ self.vectors.T
        # Matrix multiplication may round differently per column, but items with identical factors must tie.
        scores[:, self.twins] = scores[:, self.originals]
        scores.put(seen, -np.inf)
        item_indices = arrays.top_k_columns(scores, self.depth)
        return item_indices, self._rescored(
            accounts, item_indices, np.take_along_axis(scores, item_indices, axis=1)
        )

    def _rescored(
        self, accounts: np.ndarray, item_indices: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Recompute the selected scores per pair so floating-point rounding does not depend on the batch."""
        return np.where(
            scores > -np.inf,
            np.einsum("af,aif->ai", accounts, self.vectors[item_indices]),
            -np.inf,
        )

    def _to_lists(self, item_indices: np.ndarray, scores: np.ndarray) -> pa.ListArray:
        keep_mask = scores > -np.inf
        if self.enough is not None:
            is_eligible = ~self.details["excluded"].to_numpy(zero_copy_only=False)[
                item_indices
            ]
            keep_mask &= is_eligible.cumsum(axis=1) - is_eligible < self.enough
        candidates = self.details.take(item_indices[keep_mask]).append_column(
            "score", pa.array(scores[keep_mask])
        )
        return arrays.to_lists(keep_mask.sum(axis=1), candidates.to_struct_array())


class Clusters:
    """K-means item clusters with estimated score upper bounds, fitted on a ``sample`` of all ``item_count`` items.

    The maximum score among a cluster's m items is expected to exceed the centroid's score by sqrt(2 ln m) standard
    deviations. The estimated bound scales that margin by ``effort``: 0 uses centroid scores only, and about 2 or
    more gives near-perfect recall.
    """

    def __init__(self, sample: pa.Table, item_count: int, effort: float):
        vectors = arrays.to_vectors(sample, ITEMS)
        self.seeds = _k_means(vectors, round(2 * np.sqrt(len(vectors))))
        groups = [
            vectors[members]
            for members in _group_by_cluster(
                _assign_nearest_centroids(vectors, self.seeds), len(self.seeds)
            )
        ]
        self.centres = np.stack([group.mean(axis=0) for group in groups])
        self.variances = np.stack([group.var(axis=0) for group in groups])
        self.leads = effort * np.sqrt(
            2 * np.log([len(group) * item_count / len(vectors) for group in groups])
        )
        self.wave_count = len(groups).bit_length()

    def of(self, items: Rows) -> np.ndarray:
        """Return the cluster index of each item."""
        return _assign_nearest_centroids(arrays.to_vectors(items, ITEMS), self.seeds)

    def prospects(self, accounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated score upper bound and probe round for each account-cluster pair.

        Clusters are assigned to rounds in descending order of their bounds, and each round doubles in size.
        """
        score_bounds = accounts @ self.centres.T + self.leads * np.sqrt(
            accounts**2 @ self.variances.T
        )
        probe_rounds = np.empty(score_bounds.shape, np.int8)
        np.put_along_axis(
            probe_rounds,
            np.argsort(-score_bounds, kind="stable"),
            np.log2(np.arange(score_bounds.shape[1]) + 1),
            axis=1,
        )
        return score_bounds, probe_rounds


class ClusteredSearch(ExactSearch):
    """Approximate search that probes clusters in rounds.

    A cluster is pruned if its estimated upper bound does not exceed the account's current k-th best score.
    """

    def __init__(self, items: pa.Table, depth: int, clusters: Clusters):
        super().__init__(items, depth)
        self.clusters = clusters
        self.members = _group_by_cluster(clusters.of(items), len(clusters.centres))
        self.first_equal = np.arange(items.num_rows)
        self.first_equal[self.twins] = self.originals
        values_per_account = max(
            len(self.members),
            *map(len, self.members),
            self.depth * self.vectors.shape[1]
        )
        self.accounts_per_block = arrays.accounts_per_block(
            values_per_account, VALUES_PER_CLUSTERED_BLOCK
        )
        self.scored_pairs = 0

    def search(
        self, accounts: np.ndarray, seen: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        score_bounds, probe_rounds = self.clusters.prospects(accounts)
        item_indices = np.zeros((len(accounts), self.depth), int)
        scores = np.full(item_indices.shape, -np.inf)
        for probe_round in range(self.clusters.wave_count):
            thresholds = scores[:, [-1]]
            probe_mask = (probe_rounds == probe_round) & (score_bounds > thresholds)
            if probe_mask.any():
                rows, items, candidate_scores = map(
                    np.concatenate, zip(*self._visit(accounts, probe_mask, thresholds))
                )
                unseen = ~np.isin(
                    rows * len(self.vectors) + items, seen, assume_unique=True
                )
                item_indices, scores = _merged(
                    item_indices,
                    scores,
                    (rows[unseen], items[unseen], candidate_scores[unseen]),
                )
        scores = self._rescored(accounts, item_indices, scores)
        order = np.lexsort((item_indices, -scores), axis=1)
        return np.take_along_axis(item_indices, order, axis=1), np.take_along_axis(
            scores, order, axis=1
        )

    def _visit(
        self, accounts: np.ndarray, probe_mask: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[SearchResults]:
        """For each cluster selected in ``probe_mask``, yield the scored pairs that meet the account's threshold."""
        for cluster in np.flatnonzero(probe_mask.any(axis=0)):
            rows = np.flatnonzero(probe_mask[:, cluster])
            members = self.members[cluster]
            scores = accounts[rows] @ self.vectors[members].T
            duplicates = np.flatnonzero(self.first_equal[members] != members)
            scores[:, duplicates] = scores[
                :, np.searchsorted(members, self.first_equal[members[duplicates]])
            ]
            self.scored_pairs += scores.size
            row_indices, member_indices = np.nonzero(scores >= thresholds[rows])
            yield rows[row_indices], members[member_indices], scores[
                row_indices, member_indices
            ]


def _merged(
    item_indices: np.ndarray, scores: np.ndarray, candidates: SearchResults
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``candidates`` into each account's results and return the top k in descending score order."""
    account_count, depth = scores.shape
    current_results = (
        np.repeat(np.arange(account_count), depth),
        item_indices.ravel(),
        scores.ravel(),
    )
    rows, items, merged_scores = map(np.concatenate, zip(current_results, candidates))
    downcast_items, downcast_rows = (
        keys.astype(np.min_scalar_type(keys.max())) for keys in (items, rows)
    )
    order = np.lexsort((downcast_items, -merged_scores, downcast_rows))
    top_k_indices = order[
        np.searchsorted(rows[order], np.arange(account_count))[:, None]
        + np.arange(depth)
    ]
    return items[top_k_indices], merged_scores[top_k_indices]


def _find_duplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate rows and the index of each duplicate's first occurrence."""
    _, unique_indices, inverse_indices = np.unique(
        rows, axis=0, return_index=True, return_inverse=True
    )
    first_indices = unique_indices[inverse_indices.ravel()]
    duplicate_indices = np.flatnonzero(first_indices != np.arange(len(rows)))
    return duplicate_indices, first_indices[duplicate_indices]


def _k_means(points: np.ndarray, max_clusters: int, iterations: int = 7) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids using Lloyd's algorithm with a fixed seed, dropping empty clusters."""
    centroids = np.random.default_rng(0).permutation(points)[:max_clusters]
    for _ in range(iterations):
        clusters = filter(
            len,
            _group_by_cluster(
                _assign_nearest_centroids(points, centroids), len(centroids)
            ),
        )
        centroids = np.stack([points[members].mean(axis=0) for members in clusters])
    return centroids[np.unique(_assign_nearest_centroids(points, centroids))]


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = 0.5 * (centroids**2).sum(axis=1)
    blocks = np.array_split(
        points, 1 + len(points) * len(centroids) // arrays.PAIRS_PER_BLOCK
    )
    return np.concatenate(
        [(block @ centroids.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def _group_by_cluster(clusters: np.ndarray, cluster_count: int) -> list[np.ndarray]:
    return np.split(
        np.argsort(clusters, kind="stable"),
        np.bincount(clusters, minlength=cluster_count).cumsum()[:-1],
    )
