"""Cleaning of invoice lines into purchases, and per-line features.

A purchase line has a customer, is not part of a cancellation invoice (id
starting with upper-case ``C``), and has a positive quantity and a positive,
non-NaN unit price.  Among those, lines equal in every content column
(everything except ``line_no`` and ``loaded_at``) are repeats of one another;
the one with the smallest ``line_no`` is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schema import LINE_CONTENT

AUDIT_STEPS = [
    (1, "null_customer"),
    (2, "cancelled"),
    (3, "bad_quantity"),
    (4, "bad_price"),
    (5, "duplicate"),
    (6, "kept"),
]


def is_cancellation(invoice_id: Column) -> Column:
    """True for cancellation invoices; a null id is not a cancellation."""
    return F.coalesce(invoice_id.startswith("C"), F.lit(False))


def positive_price(price: Column) -> Column:
    """``price > 0``, false for null and NaN (Spark orders NaN above every number)."""
    return F.coalesce((price > 0) & ~F.isnan(price), F.lit(False))


def failed_rule(lines: DataFrame) -> Column:
    """The first filter rule a line fails, as its audit step number, or null."""
    return (F.when(F.col("customer_id").isNull(), F.lit(1))
            .when(is_cancellation(F.col("invoice_id")), F.lit(2))
            .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit(3))
            .when(~positive_price(F.col("unit_price")), F.lit(4)))


def purchase_filter() -> Column:
    return (F.col("customer_id").isNotNull()
            & ~is_cancellation(F.col("invoice_id"))
            & F.coalesce(F.col("quantity") > 0, F.lit(False))
            & positive_price(F.col("unit_price")))


def drop_repeats(lines: DataFrame) -> DataFrame:
    """Keep one line per content, the one with the smallest ``line_no``.

    Written as a hash aggregate over the content columns, so the map side
    collapses repeats before the shuffle.  The content key is close to unique
    per line, so a hot customer or item does not concentrate the shuffle.
    ``line_no`` is the row id, so the kept ``loaded_at`` is the one of the
    smallest ``line_no``; both buffers are fixed-width, which keeps Spark on
    the hash aggregate (a struct minimum would force a sort of every line).
    """
    cols = lines.columns
    firsts = (lines.groupBy(*LINE_CONTENT)
              .agg(F.min("line_no").alias("line_no"),
                   F.min_by("loaded_at", "line_no").alias("loaded_at")))
    return firsts.select(*cols)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Purchase lines: filtered and with repeats removed, columns unchanged."""
    return drop_repeats(lines.filter(purchase_filter()))


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Rows charged to each cleaning rule in rule order, all six steps present."""
    charged = lines.withColumn("_step", failed_rule(lines))
    passing = charged.filter(F.col("_step").isNull())
    per_content = passing.groupBy(*LINE_CONTENT).count()
    groups = per_content.agg(F.count(F.lit(1)).alias("kept"),
                             F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicate"))
    filtered = charged.agg(*[F.count_if(F.col("_step") == n).alias(name)
                             for n, name in AUDIT_STEPS[:4]])
    counts = filtered.select(
        "*", groups.select("kept").scalar().alias("kept"),
        groups.select("duplicate").scalar().alias("duplicate"))
    rows = F.array(*[F.struct(F.lit(n).alias("step"), F.lit(name).alias("reason"),
                              F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("rows"))
                     for n, name in AUDIT_STEPS])
    return counts.select(F.inline(rows))


def transaction_features(clean: DataFrame) -> DataFrame:
    """Line revenue and calendar parts of the invoice time (Monday is day 0)."""
    ts = F.col("invoice_ts")
    return clean.select(
        "line_no",
        (F.col("quantity") * F.col("unit_price")).alias("total_price"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.dayofmonth(ts).alias("day"),
        F.weekday(ts).alias("day_of_week"),
        F.hour(ts).alias("hour"),
    )


def with_features(clean: DataFrame) -> DataFrame:
    """Clean lines with the feature columns appended."""
    ts = F.col("invoice_ts")
    return clean.withColumns({
        "total_price": F.col("quantity") * F.col("unit_price"),
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "day_of_week": F.weekday(ts),
        "hour": F.hour(ts),
    })


def product_catalog(clean: DataFrame) -> DataFrame:
    """One description per item: of its texts, the one that first appeared last.

    Two aggregates: the first line of each (item, text) pair, then the text
    whose first line is largest.  Both combine on the map side.
    """
    firsts = (clean.filter(F.col("description").isNotNull())
              .groupBy("item_id", "description")
              .agg(F.min("line_no").alias("first_line")))
    return firsts.groupBy("item_id").agg(
        F.max_by("description", "first_line").alias("description"))
