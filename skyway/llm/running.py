"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which every group is dealt before its rows are put in order.
PARTS = 4096


def with_start(rows: DataFrame, group: str, size: str, order: list[str]) -> DataFrame:
    """Lay the rows of each group end to end: add ``start``, the sizes before a row.

    A group is dealt into ``PARTS`` parts by a hash of ``order``; rows are
    summed within a part and the parts' totals within the group, so that no
    task needs a whole group.  The result depends on the rows alone, not on how
    they were partitioned; rows that tie in ``order`` and ``size`` are
    interchangeable.  ``group`` must not be null; ``order`` may hold nulls.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    inside = Window.partitionBy(group, "_part").orderBy(*order, size)
    before = Window.partitionBy(group).orderBy("_part")
    parts = (dealt.groupBy(group, "_part").agg(F.sum(size).alias("_size"))
             .select(group, "_part", (F.sum("_size").over(before) - F.col("_size")).alias("_before")))
    upto = F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (dealt.withColumn("_upto", upto).join(parts, [group, "_part"])
            .withColumn("start", F.col("_before") + F.col("_upto") - F.col(size))
            .drop("_part", "_upto", "_before"))
