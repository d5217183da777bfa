"""Vector arithmetic on numeric array columns."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(array_col: str) -> Column:
    """Sum the elements of an array."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def squared_norm(array_col: str) -> Column:
    """Return the squared L2 norm of an array."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x * x)


def elementwise_sum(array_col: str) -> Column:
    """Aggregate equal-length arrays across rows into their element-wise sum."""
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(array_col))))
