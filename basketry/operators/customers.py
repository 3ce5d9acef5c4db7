"""Customers scored by what they bought, and followed by the month they first bought in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.frames import materialize, scalar
from basketry.functions.quantiles import exact_order_statistics

SCORES = 5


def _invoices(clean: DataFrame) -> DataFrame:
    """Day and value of every customer's invoices; a large customer's lines combine before they are exchanged."""
    return clean.groupBy("customer_id", "invoice_id").agg(
        F.max("invoice_ts").alias("last_ts"), F.sum(F.col("quantity") * F.col("unit_price")).alias("value"))


def rfm_scores(clean: DataFrame) -> DataFrame:
    """Per customer: days since the last purchase, invoices, revenue, and a score from 1 to 5 for each.

    The score is 5 less the whole fifths of all customers that are strictly
    better, so equal values score equally.  It changes at four values of a
    measure only.  Those are found as exact order statistics, so customers are
    neither sorted nor joined with their ranks.
    """
    last_day = F.to_date(F.max("last_ts"))
    totals = materialize(_invoices(clean).groupBy("customer_id").agg(
        last_day.alias("last_day"), F.count(F.lit(1)).alias("frequency"), F.round(F.sum("value"), 2).alias("monetary")))
    latest = scalar(totals.agg(F.max("last_day").alias("day")), "day")
    customers = totals.select("customer_id", F.date_diff(latest, "last_day").alias("recency_days"), "frequency", "monetary")
    better_when_greater = {"r": -F.col("recency_days"), "f": F.col("frequency"), "m": F.col("monetary")}
    values = customers.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column"), value.cast("double").alias("value"))
        for name, value in better_when_greater.items()])))

    def places(n: int) -> list[int]:
        """The worst of the best fifth, two fifths and so on, in ascending order."""
        return [n - -(-fifth * n // SCORES) for fifth in range(1, SCORES)]

    cuts = exact_order_statistics(values, places)

    def score(name: str, value: Column) -> Column:
        if name not in cuts:
            return F.lit(SCORES)
        n, found = cuts[name]
        return F.lit(SCORES) - reduce(lambda a, b: a + b, [(value < F.lit(found[at])).cast("int") for at in places(n)])

    return customers.select("*", *[score(name, value).alias(f"{name}_score") for name, value in better_when_greater.items()])


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: customers in the cohort, those who bought, and what they spent.

    Every month up to the last one with a purchase has a row for every cohort,
    also when none of its customers bought.
    """
    month = F.trunc(F.to_date("invoice_ts"), "month")
    monthly = clean.groupBy("customer_id", month.alias("month")).agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = materialize(monthly.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    last = scalar(cells.agg(F.max("month").alias("month")), "month")
    cohorts = cells.filter(F.col("cohort") == F.col("month")).select("cohort", F.col("active").alias("customers"))
    grid = cohorts.withColumn("month", F.explode(F.sequence(F.col("cohort"), last, F.expr("interval 1 month"))))
    active = F.coalesce("active", F.lit(0)).cast("long")
    since = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    return grid.join(cells, ["cohort", "month"], "left").select(
        "cohort", since.cast("int").alias("months_since"), "customers", active.alias("active"),
        (active / F.col("customers")).alias("retention"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
