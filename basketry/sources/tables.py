"""Typed readers for the parquet tables of a data folder."""

from __future__ import annotations

import os
import re

import pyarrow
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from basketry import schema as S


# Most tasks that read the footers of a table's files.
FOOTER_TASKS = 1000


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _other_schemas(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Rows (file, stored) for the files whose columns or types differ from ``declared``.

    Tasks read the footers of the files they are dealt, so many files take no
    longer on the driver than their names do.
    """
    wanted = [(f.name, f.dataType.simpleString()) for f in declared]

    def check(batches):
        for batch in batches:
            files, schemas = [], []
            for file in batch.column("file").to_pylist():
                source, place = pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))
                with source.open_input_file(place) as opened:
                    stored = from_arrow_schema(pyarrow.parquet.read_schema(opened), prefer_timestamp_ntz=True)
                if [(f.name, f.dataType.simpleString()) for f in stored] != wanted:
                    files.append(file)
                    schemas.append(stored.simpleString())
            yield pyarrow.RecordBatch.from_pydict({"file": pyarrow.array(files, pyarrow.string()),
                                                   "stored": pyarrow.array(schemas, pyarrow.string())})

    files = spark.read.schema(declared).parquet(path).inputFiles()
    names = spark.createDataFrame([(file,) for file in files], "file string")
    return names.repartition(min(len(files), FOOTER_TASKS) or 1).mapInArrow(check, "file string, stored string")


def read_table(spark: SparkSession, data_dir: str, name: str, *, check: bool = False) -> DataFrame:
    """Read one table of the folder with its declared schema.

    With ``check`` the schema of every file must match the declared one column
    for column; otherwise the declared schema is applied as the read schema, so
    Spark prunes columns and pushes filters into the parquet scan.
    """
    declared = S.TABLES[name]
    path = table_path(data_dir, name)
    if check:
        other = _other_schemas(spark, path, declared).first()
        if other:
            raise SchemaMismatch(f"{other.file}: stored schema {other.stored} differs from "
                                 f"declared {declared.simpleString()}")
    return spark.read.schema(declared).parquet(path)


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines with a NaN unit price turned into null."""
    df = read_table(spark, data_dir, "invoice_lines")
    return df.withColumn("unit_price", F.nanvl("unit_price", F.lit(None).cast("double")))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_vectors")


def item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_factors")


def user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_factors")


def recommendation_lists(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "recommendation_lists")
    if model is not None:
        df = df.filter(F.col("model") == model)
    return df


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")
