"""Places of rows in a total order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicscore.session import materialize


def with_rank(rows: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``rows`` with their place in the order, from 1 and without gaps, in the new column ``name``.

    Rows are dealt to ranges of the order; a row's place is that in its range plus the sizes of
    the ranges before. Rows that are equal in ``order`` get places next to each other.
    """
    ranges = materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"))  # a row for each task
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_place", place).join(F.broadcast(starts), "_range").withColumn(name, F.col("_before") + F.col("_place")).drop("_range", "_place", "_before")
