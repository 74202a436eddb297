"""Compacting small folders must not process an entire table in a single task."""

from pyspark.sql import functions as F

from skyledger.plans.compaction import compact_small_folders
from skyledger.sources.warehouse import Warehouse
from tests.compare import values


def test_highly_compressible_rows_are_sorted_across_multiple_tasks(spark, tmp_path):
    draft = Warehouse(spark, tmp_path).draft()
    df = spark.range(2_800_000).selectExpr(
        "id div 4000 AS norad_cat_id", "id % 4 AS day"
    )
    draft.replace("days", df, F.col("day"))
    compact_small_folders(draft, ["days"])
    assert len(draft.folders("days")) == 2
    rows_per_file = draft["days"].groupBy("_metadata.file_path").count()
    assert values(rows_per_file, "sum(count)", "max(count) <= 1000000") == {
        (2_800_000, True)
    }
