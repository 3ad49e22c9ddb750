"""Dated Parquet snapshots in object storage (``<root>/<date>/<table>/``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def snapshot_location(root: str, date: str, table: str) -> str:
    """The folder of one table's snapshot of one date."""
    return f"{root.rstrip('/')}/{date}/{table}"


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read a snapshot with the file's own schema.

    Object-store credentials and endpoints (``spark.hadoop.fs.s3a.*``) come
    from the deployment, never from code.
    """
    return spark.read.parquet(location)


def snapshot_preview(snapshot: DataFrame, order: list[str], n: int = 20,
                     show_schema: bool = True) -> DataFrame:
    """The first ``n`` rows in ``order``; prints the file's schema first.

    ``orderBy().limit()`` plans a per-task top-n, not a full sort.
    """
    if show_schema:
        snapshot.printSchema()
    return snapshot.orderBy(*order).limit(n)
