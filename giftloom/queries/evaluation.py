"""Evaluation queries for the supplied models and past tuning runs."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftloom.models import logistic
from giftloom.models.factors import FactorModel
from giftloom.models.store import get_factor_tables
from giftloom.operators import evaluation, registry
from giftloom.operators.scoring import select_allowed_picks
from giftloom.operators.tiers import with_tiers
from giftloom.plans.comparison import backtest_of
from giftloom.plans.purchases import read_catalogue, load_purchase_matrix, rated_matrix
from giftloom.queries.dates import BACKTEST_CUTOFF
from giftloom.runtime import materialize
from giftloom.sources.inputs import Inputs

VERSIONS_PER_GROUP = 8


def _evaluate_per_version(
    inputs: Inputs, metric_fn: Callable[[FactorModel], DataFrame]
) -> DataFrame:
    """Return one row of metrics per model version, materializing after each group to keep the query plan small."""
    tables, results = get_factor_tables(inputs), None
    for count, model in enumerate(list(tables.all()) or [tables.newest()], start=1):
        metrics = metric_fn(model).select(
            F.lit(model.version).cast("bigint").alias("model_version"), "*"
        )
        results = metrics if results is None else results.union(metrics)
        if count % VERSIONS_PER_GROUP == 0:
            results = materialize(results.hint("rebalance"))
    return results.filter(F.col("model_version").isNotNull())


def backtest_precision(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compute each model version's precision@3 on purchases made on or after ``cutoff``."""
    inputs = Inputs(spark, data_dir)
    backtest = backtest_of(inputs, cutoff)
    return _evaluate_per_version(
        inputs, lambda model: backtest.precision(backtest.picks(model))
    )


def popularity_precision(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compute precision@3 for the popularity baseline, which offers the items with the most buyers."""
    backtest = backtest_of(Inputs(spark, data_dir), cutoff)
    return backtest.precision(backtest.popular_picks())


def precision_by_tier(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Compute precision per tier for offers simulated as of ``cutoff``, to check if higher tiers get better picks.

    Purchases in classes that are never offered are excluded from the targets, since no pick could match them.
    """
    inputs = Inputs(spark, data_dir)
    backtest = backtest_of(inputs, cutoff).of_allowed_items(read_catalogue(inputs))
    offers = with_tiers(
        select_allowed_picks(
            get_factor_tables(inputs).newest(), backtest.past, read_catalogue(inputs)
        )
    )
    return backtest.precision(
        offers.withColumnsRenamed({"picks": "shortlist", "pred_proba": "tier"}), "tier"
    )


def model_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's logistic objective on today's ratings."""
    inputs = Inputs(spark, data_dir)
    ratings = rated_matrix(inputs)
    return _evaluate_per_version(
        inputs, lambda model: logistic.objective(model, ratings)
    )


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters of each recorded tuning run."""
    inputs = Inputs(spark, data_dir)
    return registry.select_best_trials(
        inputs["tuning_trials"], inputs["model_versions"]
    )


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model version's coverage of the accounts and items in the purchase matrix."""
    inputs = Inputs(spark, data_dir)
    return evaluation.coverage(
        get_factor_tables(inputs), materialize(load_purchase_matrix(inputs))
    )


def version_pick_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's picks between the previous and latest model versions."""
    inputs = Inputs(spark, data_dir)
    tables = get_factor_tables(inputs)
    matrix = load_purchase_matrix(inputs)
    catalogue = read_catalogue(inputs)
    latest = tables.newest()
    old_picks, new_picks = (
        select_allowed_picks(model, matrix, catalogue)
        for model in (tables.newest(below=latest.version), latest)
    )
    return evaluation.pick_changes(old_picks, new_picks)


def item_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the latest model version shortlists and picks each item, alongside its number of buyers."""
    inputs = Inputs(spark, data_dir)
    return evaluation.exposure(
        get_factor_tables(inputs).newest(),
        load_purchase_matrix(inputs),
        read_catalogue(inputs),
    )
