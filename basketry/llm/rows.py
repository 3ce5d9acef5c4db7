"""Adding columns computed in Python to a table of texts, and drawing labelled training rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.words import row_slices


def column(name: str) -> Column:
    """The column of exactly this name, also when it holds dots."""
    return F.col("`" + name.replace("`", "``") + "`")


ARROW_BYTES = 8 << 20


def limit_batches(docs: DataFrame) -> None:
    """Let the session hand rows to Python some megabytes at a time; its default counts rows, however long."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))


def add_columns(docs: DataFrame, text: str, fields: T.StructType,
                compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``docs`` with columns that ``compute`` makes from about a megabyte of rows at a time.

    Columns of ``docs`` whose names clash with new ones are replaced.  Rows stay
    in their partitions, and one text is all that has to fit in memory.
    """
    limit_batches(docs)
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in new]
    names, every = [f.name for f in kept], docs.columns
    numbered = docs.toDF(*[f"c{i}" for i in range(len(every))])  # names may hold dots

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.rename_columns(every)
            for first, end in row_slices(batch.column(text)):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names] + compute(part), names + fields.names)

    return numbered.mapInArrow(run, T.StructType(kept + fields.fields))


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, usable: Column, limit: int,
                  id_column: str = "doc_id") -> DataFrame:
    """Texts with their 0/1 ``label``, from at most ``limit`` labelled ids for which ``usable`` holds.

    Ids are taken in the order of a hash, so the sample is the same in every
    run.  Ids without a label or with labels that disagree are left out.
    """
    ids = (labels.filter(usable & column(label).isin(0, 1)).groupBy(column(id_column).alias("id"))
           .agg(F.min(column(label)).alias("label"), F.max(column(label)).alias("other"))
           .filter("id is not null and label = other")
           .orderBy(F.xxhash64("id"), "id").limit(limit).select("id", "label"))
    rows = docs.select(column(id_column).alias("id"), column("text").alias("text"))
    return rows.join(F.broadcast(ids), "id").select("id", "text", F.col("label").cast("int").alias("label"))
