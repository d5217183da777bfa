from pyspark.sql import functions as F

from giftloom.streaming import job
from tests.support import collect_sorted_rows


def test_flag_new_rows_bounds_partition_size_for_large_batch(spark, monkeypatch):
    monkeypatch.setattr(job, "DISTINCT_ROWS_PER_TASK", 200)
    flagged_df = job.flag_new_rows(spark.range(1000, 4000), spark.range(3000))
    assert collect_sorted_rows(flagged_df) == [(i, i >= 3000) for i in range(4000)]
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                flagged_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 200
    )
