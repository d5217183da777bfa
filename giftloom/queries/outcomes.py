"""Outcome queries for delivered offers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from giftloom.operators import outcomes
from giftloom.operators.sheets import clean_gift_map
from giftloom.plans.purchases import read_catalogue
from giftloom.queries.dates import EXPERIMENT_START
from giftloom.sources.inputs import Inputs


def offer_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer with the login that claimed it and its cooldown end date."""
    inputs = Inputs(spark, data_dir)
    return outcomes.match_offer_claims(inputs["offer_log"], inputs["game_events"])


def gift_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day offer-to-payment conversion rate per gift pack and tier."""
    inputs = Inputs(spark, data_dir)
    return outcomes.compute_conversion_by_gift(
        inputs["offer_log"], inputs["game_events"]
    )


def offered_class_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of offers followed within a week by a first-time purchase of an item in the offered class."""
    inputs = Inputs(spark, data_dir)
    gift_map = clean_gift_map(inputs["gift_map"])
    return outcomes.compute_class_uptake(
        inputs["offer_log"], inputs["game_events"], read_catalogue(inputs), gift_map
    )


def ab_test_result(
    spark: SparkSession, data_dir: str, start: datetime = EXPERIMENT_START
) -> DataFrame:
    """Compare the conversion rates of groups A and B, per tier and overall."""
    inputs = Inputs(spark, data_dir)
    return outcomes.evaluate_ab_test(inputs["offer_log"], inputs["game_events"], start)


def offer_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers sent to ineligible accounts: payers, new players and players still in cooldown."""
    inputs = Inputs(spark, data_dir)
    return outcomes.find_rule_violations(
        inputs["offer_log"], inputs["game_events"], inputs["players"]
    )


def offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel from offer to claim to payment."""
    inputs = Inputs(spark, data_dir)
    return outcomes.compute_offer_funnel(inputs["offer_log"], inputs["game_events"])


def first_payment_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payers, and first payments attributed to an offer, per weekly registration cohort."""
    inputs = Inputs(spark, data_dir)
    return outcomes.compute_first_payment_cohorts(
        inputs["offer_log"], inputs["game_events"], inputs["players"]
    )
