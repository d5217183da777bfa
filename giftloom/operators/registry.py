"""Model registry operations: version promotion and hyperparameter trial selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCTION = "Production"
ARCHIVED = "Archived"
TRIAL_COLUMNS = ["trial_no", "factors", "regularization", "learning_rate", "iterations"]


def version_no() -> Column:
    """Parse ``version_text`` as an integer so that 10 sorts after 9. Return null unless it is 1 to 9 digits."""
    version_text = F.col("version_text")
    return F.when(
        version_text.rlike(r"\A[0-9]{1,9}\z"), version_text.try_cast("bigint")
    )


def promote_latest(registry: DataFrame) -> DataFrame:
    """Promote each model's highest version to Production, adding ``version_no`` and ``promoted``."""
    versions = registry.withColumn("version_no", version_no())
    latest_runs = (
        versions.filter(F.col("version_no").isNotNull())
        .groupBy("model_name")
        .agg(F.max(F.struct("version_no", "run_id")).run_id.alias("latest_run"))
    )
    is_promoted = F.col("run_id").eqNullSafe(F.col("latest_run"))
    return (
        versions.join(latest_runs, "model_name", "left")
        .withColumn("stage", F.when(is_promoted, PRODUCTION).otherwise(F.col("stage")))
        .select(*versions.columns, is_promoted.alias("promoted"))
    )


def select_best_trials(trials: DataFrame, registry: DataFrame) -> DataFrame:
    """Select the trial with the highest finite precision in each run, breaking ties by earliest trial."""
    trials_by_precision = (
        trials.filter(F.abs("precision_at_3") < float("inf"))
        .distinct()
        .groupBy("run_id", "precision_at_3")
        .agg(
            F.min(F.struct(*TRIAL_COLUMNS)).alias("trial"),
            F.count("*").alias("tied_trials"),
        )
    )
    best_trials = trials_by_precision.groupBy("run_id").agg(
        F.max(F.struct("precision_at_3", "trial", "tied_trials")).alias("best"),
        F.sum("tied_trials").alias("usable_trials"),
    )
    return best_trials.join(registry, "run_id", "left").select(
        "run_id",
        "model_name",
        "best.trial.*",
        "best.precision_at_3",
        "usable_trials",
        "best.tied_trials",
    )
