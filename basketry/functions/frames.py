"""Helpers for combining small aggregate results without joins."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

T = TypeVar("T")


def one_row(spark: SparkSession, **values: Column) -> DataFrame:
    """A one-row frame whose columns are the given (scalar subquery) columns."""
    return spark.range(1).select(*[v.alias(k) for k, v in values.items()])


def scalar(df: DataFrame, column: str) -> Column:
    """The single value of ``column`` in the one-row frame ``df``, as a column."""
    return df.select(column).scalar()


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once for repeated use.

    With a checkpoint folder (``spark.checkpoint.dir``) it is written there
    and read back, which also cuts its lineage, so a lost executor does not
    replay the jobs that built it; otherwise it is persisted.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def side_by_side(spark: SparkSession, steps: list[Callable[[], T]]) -> list[T]:
    """The results of ``steps``, whose jobs run at the same time and share the cores that one alone leaves idle."""
    started = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(1, len(started))) as pool:
        return list(pool.map(lambda step: step(), started))


def with_position(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """``df`` with each row's position in a global order, counted from 1.

    Rows are dealt into ranges of the order and numbered within them; each range
    adds the number of rows before it, so no task sorts them all.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows"))
                          .alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return (ranges.join(F.broadcast(before), "_range").withColumn(name, place.cast("int"))
            .drop("_range", "_before"))
