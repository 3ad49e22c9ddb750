"""Gapless row numbers over a sorted table, computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cilex.session import checkpoint_dir


def number_rows(df: DataFrame, order: list[str], id_col: str = "id",
                partitions: int | None = None) -> DataFrame:
    """Add ``id_col``: 1-based position of each row in ascending ``order``.

    A global ``row_number`` would sort every row in one task.  Instead the
    rows are range-partitioned on ``order`` and sorted within partitions;
    each row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the high bits, local
    position in the low 33).  That layout is checkpointed to reliable storage
    so the partition boundaries cannot move on recomputation; the id is then
    the local position plus the row count of all earlier partitions, whose
    per-partition counts (one row per partition) are summed on a tiny table.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The input is materialised first: range partitioning samples its input
    # in a separate job, which would otherwise recompute the whole upstream
    # plan once more.
    source = df.checkpoint(eager=True)
    ranged = source.repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), 33))
              .checkpoint(eager=True))
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = placed.join(F.broadcast(offsets), "_pid")
    cols = [c for c in df.columns]
    return numbered.select((F.col("_off") + F.col("_pos") + 1).cast("long").alias(id_col), *cols)


def prefix_sums(df: DataFrame, order: list[str], weight: str, out: str = "before",
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each row in ``order``.

    The same layout as :func:`number_rows` (range partitions, checkpointed
    positions); within a partition a running sum over its own rows, plus the
    totals of all earlier partitions.  Meant for tables of modest size, such
    as one row per artifact.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = df.checkpoint(eager=True)
    ranged = source.repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), 33))
              .checkpoint(eager=True))
    earlier_here = (Window.partitionBy("_pid").orderBy("_pos")
                    .rowsBetween(Window.unboundedPreceding, -1))
    local = placed.withColumn("_local", F.coalesce(F.sum(weight).over(earlier_here), F.lit(0)))
    totals = placed.groupBy("_pid").agg(F.sum(weight).alias("_t"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .select(*df.columns, (F.col("_off") + F.col("_local")).cast("long").alias(out)))
