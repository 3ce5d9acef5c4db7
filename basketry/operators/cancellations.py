"""Cancelled lines and the purchases they most likely undo."""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.cleaning import clean_lines, drop_repeats, is_cancellation

# Shipped to executors by value, so they need pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = ["customer_id", "item_id"]


def cancelled_lines(lines: DataFrame) -> DataFrame:
    """Lines of a known customer that take units back on a cancellation invoice, repeats removed."""
    return drop_repeats(lines.filter(F.col("customer_id").isNotNull() & is_cancellation(F.col("invoice_id"))
                                     & (F.col("quantity") < 0)))


def latest_large_enough(events: Iterable[tuple]) -> Iterator[tuple]:
    """For each cancellation, the last purchase before it of at least as many units.

    ``events`` are (key, is_cancellation, line_no, units, day) in order of key and
    time.  A purchase is forgotten once a later one of the same key is as large,
    so what is remembered has ever fewer units and can be searched by halving.
    Yields (key, line_no, units, day, purchase's line_no, purchase's day).
    """
    current, fewer, bought = None, [], []
    for key, cancels, line_no, units, day in events:
        if key != current:
            current, fewer, bought = key, [], []
        if cancels:
            place = bisect_right(fewer, -units) - 1
            yield key, line_no, units, day, *(bought[place] if place >= 0 else (None, None))
        else:
            while fewer and -fewer[-1] <= units:
                fewer.pop()
                bought.pop()
            fewer.append(-units)
            bought.append((line_no, day))


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Per cancelled line, the customer's latest earlier purchase of the item with enough units.

    Purchases and cancellations of a customer and item are read once, in order of
    time, instead of being joined with each other.  Only purchases of items that
    the customer also cancelled are moved.
    """
    cancelled = cancelled_lines(lines)
    day = F.unix_date(F.to_date("invoice_ts")).alias("day")
    back = cancelled.select(*KEY, "invoice_ts", F.lit(1).alias("cancels"), "line_no", (-F.col("quantity")).alias("units"), day)
    bought = clean_lines(lines).join(cancelled.select(*KEY).distinct(), KEY, "left_semi").select(
        *KEY, "invoice_ts", F.lit(0).alias("cancels"), "line_no", F.col("quantity").alias("units"), day)
    ordered = (back.unionByName(bought).repartition(*KEY).sortWithinPartitions(*KEY, "invoice_ts", "cancels", "line_no")
               .select(*KEY, "cancels", "line_no", "units", "day"))
    types = [("customer_id", pa.int64()), ("item_id", pa.string()), ("line_no", pa.int64()), ("units", pa.int64()),
             ("day", pa.int32()), ("purchase_line_no", pa.int64()), ("purchase_day", pa.int32())]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def events():
            for batch in batches:
                customer, item, *rest = (column.to_pylist() for column in batch.columns)
                yield from zip(zip(customer, item), *rest)

        rows = []
        for key, *found in latest_large_enough(events()):
            rows.append((*key, *found))
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), types)], [n for n, _ in types])
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), types)], [n for n, _ in types])

    found = ordered.mapInArrow(match, "customer_id long, item_id string, line_no long, units long, day int, "
                                      "purchase_line_no long, purchase_day int")
    return found.select("line_no", *KEY, "units", "purchase_line_no", (F.col("day") - F.col("purchase_day")).alias("days_between"))
