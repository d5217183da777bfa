"""Score items with a factor model to get each player's top-k unseen items.

Results have one row per account, holding an array in rank order, so downstream steps need no window function
or second aggregation.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom import rules
from giftloom.models import arrays
from giftloom.models.factors import FactorModel
from giftloom.models.pairs import get_max_broadcast_items, map_pairs, map_tiles
from giftloom.models.search import ClusteredSearch, Clusters, ExactSearch
from giftloom.operators.matrix import build_account_histories
from giftloom.operators.sheets import with_item_class
from giftloom.runtime import create_local_df, materialize

DEFAULT_SEARCH_EFFORT = 1.0

# Number of items sampled to fit the clusters for approximate search. Every item is then assigned to a cluster.
CLUSTER_SAMPLE = 50_000


def shortlists(
    model: FactorModel, matrix: DataFrame, depth: int = rules.SHORTLIST_SIZE
) -> DataFrame:
    """Return a ``shortlist`` of the top unseen items for each account that has factors and matrix cells.

    Each list is sorted by score descending, with ties broken by item in code point order.
    """
    return _search_top_k(
        _build_account_profiles(model, matrix),
        model,
        partial(ExactSearch, depth=depth),
        depth,
    )


def build_approximate_shortlists(
    model: FactorModel,
    matrix: DataFrame,
    depth: int = rules.SHORTLIST_SIZE,
    effort: float = DEFAULT_SEARCH_EFFORT,
) -> DataFrame:
    """Approximate ``shortlists`` by scoring only promising item clusters. Higher ``effort`` improves recall.

    If there are too many items to broadcast, they are partitioned by cluster and accounts are shuffled to the
    clusters they probe. Both strategies give the same results.
    """
    item_count = model.items.count()
    if not item_count:
        return shortlists(model, matrix, depth)
    sample = (
        model.items.orderBy(F.xxhash64("item"))
        .limit(CLUSTER_SAMPLE)
        .toArrow()
        .sort_by("item")
    )
    clusters = Clusters(sample, item_count, effort)
    profiles = _build_account_profiles(model, matrix)
    if item_count > get_max_broadcast_items(matrix.sparkSession, model.rank):
        return _search_clusters_with_shuffle(profiles, model, clusters, depth)
    return _search_top_k(
        profiles, model, partial(ClusteredSearch, depth=depth, clusters=clusters), depth
    )


def build_popularity_shortlists(
    accounts: DataFrame, items: DataFrame, depth: int
) -> DataFrame:
    """Build shortlists of items ranked by ``buyers``, excluding any items in the account's ``cells``.

    Each account scans only the top ``depth`` items of the ranking plus one for each item it has already seen.
    """
    accounts = materialize(accounts)
    seen_items = F.coalesce("cells.item", F.array())
    max_seen_count = accounts.agg(F.zeroifnull(F.max(F.size(seen_items)))).first()[0]
    top_items = items.orderBy(F.desc("buyers"), "item").limit(max_seen_count + depth)
    ranking = top_items.select(
        F.sort_array(F.collect_list(F.struct(-F.col("buyers"), "item")))["item"]
    ).scalar()
    unseen_items = F.slice(
        F.array_except(F.slice(ranking, 1, F.size(seen_items) + depth), seen_items),
        1,
        depth,
    )
    return accounts.withColumn("item", unseen_items).select(
        "account_id", F.arrays_zip("item").alias("shortlist")
    )


def with_item_classes(model: FactorModel, catalogue: DataFrame) -> FactorModel:
    """Return ``model`` with class columns added to its items, so they propagate to the shortlists."""
    return replace(model, items=with_item_class(model.items, catalogue))


def top_allowed_items(shortlist: str | Column) -> Column:
    """Return the first three non-excluded items of a classified shortlist, with their original ``rank_no``."""
    ranked = F.transform(
        shortlist, lambda entry, index: entry.withField("rank_no", index + 1)
    )
    return F.slice(
        F.filter(ranked, lambda entry: ~entry.excluded), 1, rules.GIFTS_PER_OFFER
    )


def select_allowed_picks(
    model: FactorModel, matrix: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Select one to three ``picks`` per account, dropping accounts that have none.

    Excluded classes are filtered out after the shortlist is truncated, so items outside it are never picked.
    """
    make_search = partial(
        ExactSearch, depth=rules.SHORTLIST_SIZE, enough=rules.GIFTS_PER_OFFER
    )
    top_k = _search_top_k(
        _build_account_profiles(model, matrix),
        with_item_classes(model, catalogue),
        make_search,
        rules.SHORTLIST_SIZE,
    )
    servable = top_k.filter(F.array_contains("shortlist.excluded", False))
    return servable.select("account_id", top_allowed_items("shortlist").alias("picks"))


def explode_with_position(
    accounts: DataFrame, array_col: str, position_col: str, *fields: str
) -> DataFrame:
    """Explode ``array_col`` into one row per element, with a 1-based ``position_col`` and the given fields."""
    exploded = accounts.select(
        "account_id", F.posexplode_outer(array_col).alias("place", "element")
    )
    return exploded.filter(F.col("place").isNotNull()).select(
        "account_id",
        (F.col("place") + 1).alias(position_col),
        *[f"element.{field}" for field in fields],
    )


def _build_account_profiles(model: FactorModel, matrix: DataFrame) -> DataFrame:
    return build_account_histories(matrix).join(model.accounts, "account_id")


def _search_top_k(
    profiles: DataFrame, model: FactorModel, make_search: partial, depth: int
) -> DataFrame:
    top_k, is_tiled = map_pairs(
        profiles, model.items, model.rank, make_search, _shortlist_schema(model)
    )
    return _merge_shortlists(top_k, depth) if is_tiled else top_k


def _shortlist_schema(model: FactorModel) -> str:
    entry_type = (
        model.items.drop("features", "bias")
        .withColumn("score", F.lit(0.0))
        .schema.simpleString()
    )
    return f"account_id bigint, shortlist array<{entry_type}>"


def _merge_shortlists(partial_lists: DataFrame, depth: int) -> DataFrame:
    entries = F.flatten(F.collect_list("shortlist"))
    keyed = F.transform(
        entries,
        lambda entry: F.struct((0 - entry.score).alias("key"), entry.alias("entry")),
    )
    return partial_lists.groupBy("account_id").agg(
        F.slice(F.sort_array(keyed), 1, depth).entry.alias("shortlist")
    )


def _search_clusters_with_shuffle(
    profiles: DataFrame, model: FactorModel, clusters: Clusters, depth: int
) -> DataFrame:
    """Run each wave of ``ClusteredSearch`` as one shuffle of the accounts to the clusters they probe in that wave."""

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            items.append_column("cluster", pa.array(clusters.of(items), pa.int32()))
            for items in batches
        )

    def route_accounts(
        batches: Iterator[pa.RecordBatch], wave: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for accounts in arrays.slices(
                batch, arrays.accounts_per_block(len(clusters.centres))
            ):
                score_bounds, waves = clusters.prospects(
                    arrays.to_vectors(accounts, arrays.ACCOUNTS)
                )
                row_indices, cluster_ids = np.nonzero(
                    (waves == wave)
                    & (score_bounds > accounts["floor"].to_numpy()[:, None])
                )
                yield accounts.take(row_indices).append_column(
                    "cluster", pa.array(cluster_ids, pa.int32())
                )

    def with_cluster(df: DataFrame, map_func: Callable) -> DataFrame:
        return materialize(
            df.mapInArrow(map_func, df.withColumn("cluster", F.lit(0)).schema)
        )

    items = with_cluster(model.items, assign_clusters)
    profiles = materialize(profiles)
    schema = _shortlist_schema(model)
    top_k = create_local_df(profiles.sparkSession, [], schema)
    score_threshold = F.coalesce(
        F.get("shortlist", depth - 1)["score"], F.lit(float("-inf"))
    ).alias("floor")
    for wave in range(clusters.wave_count):
        queries = profiles.join(top_k, "account_id", "left").select(
            *profiles.columns, score_threshold
        )
        probes = with_cluster(queries, partial(route_accounts, wave=wave))
        if probes.isEmpty():
            break
        wave_results = map_tiles(
            probes,
            items,
            model.rank,
            partial(ExactSearch, depth=depth),
            schema,
            by="cluster",
        )
        top_k = materialize(_merge_shortlists(top_k.union(wave_results), depth))
    return top_k
