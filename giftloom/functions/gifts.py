"""Column expressions for an offer's gift classes and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftloom import rules


def is_excluded_class(fine_class: Column) -> Column:
    """Return whether gifts of this class are excluded from offers."""
    return fine_class.contains(rules.EXCLUSION_MARKER)


def build_numbered_labels(classes: Column) -> Column:
    """Append an occurrence number to each class so that every label identifies a distinct gift pack.

    The game expects the highest-numbered label of each class at the end: [A, B, B] becomes [B1, A1, B2].
    """

    def count_occurrences(class_name: Column) -> Column:
        return F.size(classes) - F.size(F.array_remove(classes, class_name))

    def build_lower_labels(class_name: Column) -> Column:
        duplicates = F.array_repeat(class_name, count_occurrences(class_name) - 1)
        return F.transform(duplicates, lambda x, i: F.concat(x, i + 1))

    distinct_classes = F.array_distinct(classes)
    highest_labels = F.transform(
        distinct_classes, lambda x: F.concat(x, count_occurrences(x))
    )
    return F.concat(
        F.flatten(F.transform(distinct_classes, build_lower_labels)), highest_labels
    )


def clip_at_zero(score: Column) -> Column:
    """Clip ``score`` to a minimum of 0."""
    return F.greatest(score, F.lit(0.0))


def mean_score(scores: Column) -> Column:
    """Average the scores over all slots of an offer; negative scores and unfilled slots count as 0."""
    total = F.aggregate(
        scores, F.lit(0.0), lambda acc, score: acc + clip_at_zero(score)
    )
    return total / rules.GIFTS_PER_OFFER


def round_score(score: Column) -> Column:
    """Round the decimal representation of ``score`` to two places using half-even rounding."""
    return F.bround(score, 2)


def tier(score: Column, low_threshold: Column, high_threshold: Column) -> Column:
    """Bucket ``score`` into a tier. A score equal to a threshold falls in the lower tier."""
    low, medium, high = rules.TIERS
    return (
        F.when(score <= low_threshold, low)
        .when(score <= high_threshold, medium)
        .otherwise(high)
    )
