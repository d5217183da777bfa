"""Column expressions for parsing the ``name*count`` entries of a purchase."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"


def split_entries(item_gain: Column) -> Column:
    """Split on tabs, keeping empty entries. Null or empty input yields a single empty entry."""
    return F.split(F.coalesce(item_gain, F.lit("")), "\t")


def parse_entry_count(entry: Column) -> Column:
    """Parse the count from the second ``*``-delimited field. Return 1 if there is no ``*``, or null if malformed."""
    count_str = F.substring_index(F.substring_index(entry, "*", 2), "*", -1)
    return F.when(~entry.contains("*"), 1).when(
        count_str.rlike(COUNT_PATTERN), count_str.try_cast("bigint")
    )


def parse_entry_item(route: Column, entry: Column) -> Column:
    """Build the catalogue key: ``route_name``, or just the route if the entry has no name."""
    has_name = (entry != "") & ~entry.startswith("*")
    return F.concat_ws("_", route, F.when(has_name, F.substring_index(entry, "*", 1)))
