"""Loading the raw worksheet rows into the typed line table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import read_table


@dataclass
class LoadResult:
    table: DataFrame
    rows: int
    columns: int
    path: str


def load_invoice_lines(spark: SparkSession, source_dir: str, out_path: str) -> LoadResult:
    """Read ``invoice_lines`` with its declared schema (a mismatch fails),
    turn a NaN unit price into null, write the typed table to ``out_path`` and
    read it back.  Text columns are kept byte for byte."""
    raw = read_table(spark, source_dir, "invoice_lines", check=True)
    typed = raw.withColumn("unit_price", F.nanvl("unit_price", F.lit(None).cast("double")))
    typed.write.mode("errorifexists").parquet(out_path)
    table = spark.read.schema(raw.schema).parquet(out_path)
    return LoadResult(table=table, rows=table.count(), columns=len(table.columns), path=out_path)
