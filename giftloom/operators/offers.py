"""Build offers from recommended items (picks). Each offer has three slots, each with a gift pack ID."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftloom import rules
from giftloom.errors import InvalidInputError
from giftloom.functions.draws import random_int
from giftloom.functions.gifts import clip_at_zero, build_numbered_labels
from giftloom.models.factors import FactorModel
from giftloom.operators.matrix import (
    count_buyers_per_item,
    build_account_histories,
    build_matrix_for_accounts,
    filter_by_accounts,
)
from giftloom.operators.ordering import index_distinct_values
from giftloom.operators.scoring import (
    select_allowed_picks,
    build_popularity_shortlists,
    explode_with_position,
)
from giftloom.operators.sheets import get_allowed_classes, with_item_class
from giftloom.operators.tiers import assign_ab_groups, with_tiers
from giftloom.runtime import broadcast_if_small, materialize


class OfferOptions(NamedTuple):
    """Options for building offers.

    ``experiment`` splits the batch into groups A and B. ``strict`` rejects missing gift IDs and duplicate tier
    boundaries.
    """

    seed: int = 0
    experiment: bool = False
    strict: bool = False


DEFAULT_OPTIONS = OfferOptions()


def _build_slot(
    item: Column, fine_class: Column, score: Column, is_filler: bool
) -> Column:
    fields = {
        "item": item,
        "fine_class": fine_class,
        "score": score,
        "is_filler": F.lit(is_filler),
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def with_slots(picks: DataFrame, catalogue: DataFrame, seed: int = 0) -> DataFrame:
    """Add three ``slots`` per account: its picks with scores clipped at 0, padded with distinct random classes."""
    classes, num_classes = index_distinct_values(
        get_allowed_classes(catalogue), "fine_class", "class_no"
    )
    first_index = random_int(max(num_classes, 1), "first filler", seed, "account_id")
    second_index = (
        first_index
        + 1
        + random_int(max(num_classes - 1, 1), "second filler", seed, "account_id")
    ) % max(num_classes, 1)
    with_fillers = picks
    classes = broadcast_if_small(classes)
    for name, class_index in {"first": first_index, "second": second_index}.items():
        with_fillers = with_fillers.join(
            classes.toDF(name, f"{name}_no"), class_index == F.col(f"{name}_no"), "left"
        )

    pick_slots = F.transform(
        "picks",
        lambda pick: _build_slot(
            pick.item, pick.fine_class, clip_at_zero(pick.score), False
        ),
    )
    filler_slots = [
        _build_slot(F.lit(rules.FILLER_ITEM), F.col(name), F.lit(0.0), True)
        for name in ("first", "second")
    ]
    slots = F.when(
        F.size("picks") + num_classes >= rules.GIFTS_PER_OFFER,
        F.slice(F.concat(pick_slots, F.array(*filler_slots)), 1, rules.GIFTS_PER_OFFER),
    ).otherwise(
        F.raise_error(f"too few allowed classes to fill an offer: {num_classes}")
    )
    return with_fillers.select(*picks.columns, slots.alias("slots"))


def with_gifts(accounts: DataFrame, classes: Column, gift_map: DataFrame) -> DataFrame:
    """Add up to three ``classes``, their numbered ``labels``, and each label's ``gifts_id`` ('empty' if unmapped).

    Each slot uses a separate lookup join, which avoids exploding and re-aggregating the arrays.
    """
    df = accounts.withColumns(
        {"classes": classes, "labels": build_numbered_labels(classes)}
    )
    base_columns = df.columns
    slot_indices = range(rules.GIFTS_PER_OFFER)
    gift_lookup = broadcast_if_small(gift_map.select("label", "gifts_id"))
    for slot in slot_indices:
        slot_lookup = gift_lookup.toDF(f"label_{slot}", f"gift_{slot}")
        df = df.join(
            slot_lookup, F.get("labels", slot) == F.col(f"label_{slot}"), "left"
        )
    gift_ids = F.array(
        *[
            F.coalesce(f"gift_{slot}", F.lit(rules.MISSING_GIFT))
            for slot in slot_indices
        ]
    )
    return df.select(
        *base_columns, F.slice(gift_ids, 1, F.size("labels")).alias("gifts_id")
    )


def build_offers(
    picks: DataFrame,
    catalogue: DataFrame,
    gift_map: DataFrame,
    options: OfferOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build one offer per account with picks, including its three gift IDs, score, tier and A/B group."""
    tiered = with_tiers(picks, options.strict)
    with_groups = (
        assign_ab_groups(tiered, options.seed)
        if options.experiment
        else tiered.withColumn("ab_group", F.lit("A"))
    )
    offers = with_gifts(
        with_slots(with_groups, catalogue, options.seed),
        F.col("slots.fine_class"),
        gift_map,
    )
    if options.strict:
        unmapped = (
            offers.select(F.explode("labels").alias("label"))
            .join(gift_map, "label", "left_anti")
            .first()
        )
        if unmapped:
            raise InvalidInputError(
                f"the gift map has no id for the label {unmapped.label!r}"
            )
    picked_items = F.col("picks.item").alias("picked_items")
    return offers.select(
        "account_id", "gifts_id", picked_items, "avg_scores", "pred_proba", "ab_group"
    )


def get_required_labels(
    picks: DataFrame, catalogue: DataFrame, gift_map: DataFrame
) -> DataFrame:
    """Return every possible offer label with its gift ID, if any, and the number of accounts whose picks use it."""
    suffixes = F.sequence(F.lit(1), F.lit(rules.GIFTS_PER_OFFER))
    labels = F.transform(suffixes, lambda suffix: F.concat("fine_class", suffix))
    possible_labels = get_allowed_classes(catalogue).select(F.explode(labels), F.lit(0))
    used_labels = picks.select(
        F.explode(F.array_distinct(build_numbered_labels(F.col("picks.fine_class")))),
        F.lit(1),
    )
    return (
        possible_labels.union(used_labels)
        .toDF("label", "accounts")
        .groupBy("label")
        .agg(F.sum("accounts").alias("accounts"))
        .join(gift_map, "label", "left")
        .select("label", "gifts_id", F.isnull("gifts_id").alias("missing"), "accounts")
    )


def popular_fallback(
    requested_accounts: DataFrame,
    model: FactorModel,
    matrix: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Recommend the most popular allowed, unseen items to requested accounts that have no model picks."""
    account_cells = filter_by_accounts(matrix, requested_accounts)
    accounts_without_picks = (
        requested_accounts.dropna()
        .distinct()
        .join(
            select_allowed_picks(model, account_cells, catalogue),
            "account_id",
            "left_anti",
        )
        .join(build_account_histories(account_cells), "account_id", "left")
    )
    allowed_items = with_item_class(count_buyers_per_item(matrix), catalogue).filter(
        ~F.col("excluded")
    )
    shortlists = build_popularity_shortlists(
        accounts_without_picks, allowed_items, rules.GIFTS_PER_OFFER
    )
    picks = explode_with_position(shortlists, "shortlist", "slot", "item").join(
        broadcast_if_small(allowed_items), "item"
    )
    return picks.select("account_id", "slot", "item", "fine_class", "buyers")


def explain_outcomes(
    active_accounts: DataFrame,
    model: FactorModel,
    events: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """Return each account's ``outcome``.

    This is its exclusion reason (``obstacle``) if set, otherwise the reason the model cannot serve it, or
    'offered' if neither applies.
    """
    active_accounts = materialize(active_accounts)
    cells = materialize(
        build_matrix_for_accounts(
            events, catalogue, active_accounts.filter(F.col("obstacle").isNull())
        )
    )
    checks = {
        "no_history": cells.select("account_id").distinct(),
        "no_factors": model.accounts,
        "no_allowed_item": select_allowed_picks(model, cells, catalogue),
    }
    df = active_accounts
    for reason, passing_accounts in checks.items():
        df = df.join(
            passing_accounts.select("account_id", F.lit(False).alias(reason)),
            "account_id",
            "left",
        )
    failure_reasons = [F.when(F.col(reason).isNull(), reason) for reason in checks]
    return df.select(
        "account_id",
        F.coalesce("obstacle", *failure_reasons, F.lit("offered")).alias("outcome"),
    )
