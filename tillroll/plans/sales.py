"""Sales analyses over invoice headers: trends, shares, countries and filters.

Series over calendar periods (months, years) hold one row per period after
the grouping, so their windows and grand totals run over at most a few
hundred rows however large the invoice table is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (day_start, line_revenue, month_label, month_start, weekday_label,
                                        year_label, year_start)
from tillroll.functions.numeric import exact_mean, round_ratio
from tillroll.operators.shares import share_of_grouped_total


def monthly_sales_trend(invoice: DataFrame) -> DataFrame:
    """Revenue per month present and the change from the previous month present."""
    months = invoice.groupBy(month_label("invoice_date").alias("month")).agg(F.sum("total").alias("total_spendings"))
    w = Window.orderBy("month")
    return (months.withColumn("prev_month_spending_diff", F.col("total_spendings") - F.lag("total_spendings").over(w))
            .orderBy("month"))


def yearly_sales_trend(invoice: DataFrame) -> DataFrame:
    """Revenue and invoices per year present, with the change from the previous year present."""
    years = invoice.groupBy(year_label("invoice_date").alias("year")).agg(
        F.sum("total").alias("total_sale"), F.count(F.lit(1)).alias("number_of_invoices"))
    w = Window.orderBy("year")
    return (years.withColumn("prev_year_diff", F.col("total_sale") - F.lag("total_sale").over(w))
            .orderBy("year"))


def monthly_sales_share(invoice: DataFrame) -> DataFrame:
    """Revenue of each year-month and its percentage of all revenue (3 places)."""
    months = invoice.groupBy(month_label("invoice_date").alias("invoice_date")).agg(
        F.sum("total").alias("total_month_sale"))
    return (share_of_grouped_total(months, "total_month_sale", "percentage_of_total_sale", 3, 2)
            .withColumn("percentage_of_total_sale", F.col("percentage_of_total_sale").cast("decimal(10,3)"))
            .orderBy("invoice_date"))


def month_of_year_share(invoice: DataFrame) -> DataFrame:
    """Revenue per month of the year, all years pooled, and its percentage (3 places)."""
    months = invoice.groupBy(F.month("invoice_date").alias("month_of_year")).agg(
        F.sum("total").alias("total_month_sale"))
    return (share_of_grouped_total(months, "total_month_sale", "percentage_of_total_sale", 3, 2)
            .orderBy("month_of_year"))


def weekday_invoice_share(invoice: DataFrame) -> DataFrame:
    """Percentage of invoices by count on each weekday (name padded to 9)."""
    days = invoice.groupBy(weekday_label("invoice_date").alias("invoice_day")).agg(F.count(F.lit(1)).alias("_n"))
    return (share_of_grouped_total(days, "_n", "invoice_percentage", 2, 0)
            .orderBy(F.col("invoice_percentage").desc(), "invoice_day").select("invoice_day", "invoice_percentage"))


def country_order_value(invoice: DataFrame) -> DataFrame:
    """Per billing country (exact text, NULL its own row): mean, count, revenue and share."""
    countries = invoice.groupBy("billing_country").agg(
        F.count(F.lit(1)).alias("number_of_invoices"), F.sum("total").alias("total_sale"))
    shared = share_of_grouped_total(countries, "total_sale", "total_sale_percentrage_of_market", 2, 2)
    return shared.select(
        "billing_country",
        exact_mean(F.col("total_sale"), F.col("number_of_invoices"), 16, scale=2, precision=38)
        .alias("average_total_sale"),
        "number_of_invoices", "total_sale", "total_sale_percentrage_of_market")


def _growth_text(current: Column, previous: Column) -> Column:
    """Growth in percent, 1 place, as text with a percent sign; NULL on a zero base."""
    rounded = round_ratio(current - previous, previous, 1, num_scale=2, den_scale=2, factor=100, precision=38)
    return F.when(rounded.isNotNull(), F.concat(rounded.cast("string"), F.lit("%")))


def _growth_key(current: Column, previous: Column) -> Column:
    """Unrounded growth ratio for ordering; NULL on a zero base."""
    return F.try_divide((current - previous).cast("decimal(21,2)"), previous.cast("decimal(20,2)"))


def _in_years(ts: str, years: Sequence[int]) -> Column:
    """Half-open timestamp ranges, one per year, which reach the Parquet scan."""
    cond = None
    for y in sorted(set(years)):
        c = (F.col(ts) >= year_start(y)) & (F.col(ts) < year_start(y + 1))
        cond = c if cond is None else cond | c
    return cond


def country_yoy_growth(invoice: DataFrame, years: tuple[int, int] = (2023, 2024)) -> DataFrame:
    """Revenue growth of each country from the earlier to the later year, both with sales.

    One grouping by country yields both years' sums; a country qualifies when
    it has invoices in each year.  Rows come highest unrounded growth first.
    """
    earlier, later = years
    year = F.year("invoice_date")
    per = (invoice.filter(F.col("billing_country").isNotNull() & _in_years("invoice_date", [earlier, later]))
           .groupBy("billing_country").agg(
               F.sum(F.when(year == later, F.col("total"))).alias("total_sale"),
               F.sum(F.when(year == earlier, F.col("total"))).alias("total_sale_prev_year"),
               F.count(F.when(year == later, True)).alias("_n_later"),
               F.count(F.when(year == earlier, True)).alias("_n_earlier"))
           .filter((F.col("_n_later") > 0) & (F.col("_n_earlier") > 0)))
    out = (per.withColumn("year", F.lit("%04d" % later))
           .withColumn("sales_growth", _growth_text(F.col("total_sale"), F.col("total_sale_prev_year")))
           .withColumn("_key", _growth_key(F.col("total_sale"), F.col("total_sale_prev_year"))))
    return (out.orderBy(F.col("_key").desc_nulls_last(), "billing_country")
            .select("billing_country", "year", "total_sale", "total_sale_prev_year", "sales_growth"))


def country_growth_all_years(invoice: DataFrame) -> DataFrame:
    """Growth of every country and year whose preceding calendar year has sales, ranked per year."""
    per = (invoice.filter(F.col("billing_country").isNotNull())
           .groupBy("billing_country", F.year("invoice_date").alias("_y"))
           .agg(F.sum("total").alias("total_sale")))
    w = Window.partitionBy("billing_country").orderBy("_y")
    seq = (per.withColumn("_prev_y", F.lag("_y").over(w))
           .withColumn("total_sale_prev_year", F.lag("total_sale").over(w))
           .filter(F.col("_prev_y") == F.col("_y") - 1))
    seq = (seq.withColumn("sales_growth", _growth_text(F.col("total_sale"), F.col("total_sale_prev_year")))
           .withColumn("_key", _growth_key(F.col("total_sale"), F.col("total_sale_prev_year"))))
    rank = F.dense_rank().over(Window.partitionBy("_y").orderBy(F.col("_key").desc_nulls_last()))
    return seq.select("billing_country", F.format_string("%04d", F.col("_y")).alias("year"), "total_sale",
                      "total_sale_prev_year", "sales_growth", rank.cast("bigint").alias("growth_rank"))


def countries_active_in_years(invoice: DataFrame, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    """Countries (never NULL) with at least one invoice in each listed year."""
    wanted = sorted(set(years))
    per = (invoice.filter(F.col("billing_country").isNotNull() & _in_years("invoice_date", wanted))
           .select("billing_country", F.year("invoice_date").alias("_y")).distinct()
           .groupBy("billing_country").agg(F.count(F.lit(1)).alias("_years")))
    return per.filter(F.col("_years") == len(wanted)).select("billing_country")


def invoices_in_period(invoice: DataFrame, first_day: str = "2023-01-01",
                       last_day: str = "2023-12-31") -> DataFrame:
    """Invoices dated on or after ``first_day`` and on or before any time of ``last_day``."""
    after_last = (dt.date.fromisoformat(last_day) + dt.timedelta(days=1)).isoformat()
    return (invoice.filter((F.col("invoice_date") >= day_start(first_day))
                           & (F.col("invoice_date") < day_start(after_last)))
            .select("invoice_id", "customer_id", "invoice_date", "total"))


def invoices_in_countries(invoice: DataFrame, countries: Sequence[str] = ("USA", "Canada")) -> DataFrame:
    """Invoices whose billing country equals a listed value exactly."""
    return invoice.filter(F.col("billing_country").isin(list(countries))).select(
        "invoice_id", "billing_country", "total")


def countries_with_min_invoices(invoice: DataFrame, min_invoices: int = 100) -> DataFrame:
    """Billing countries (NULL included as a group) with at least ``min_invoices`` invoices."""
    return (invoice.groupBy("billing_country").agg(F.count(F.lit(1)).alias("number_of_invoices"))
            .filter(F.col("number_of_invoices") >= min_invoices))


def billing_countries(invoice: DataFrame) -> DataFrame:
    """Distinct billing country values as they appear, NULL included."""
    return invoice.select("billing_country").distinct()


def invoices_above_average(invoice: DataFrame) -> DataFrame:
    """Invoices whose total is strictly above the exact mean of all totals.

    The comparison ``total * n > sum`` is exact.  The sum, the count and the
    rounded mean are one aggregate row, computed once and broadcast.
    """
    stats = (invoice.agg(F.sum("total").alias("_sum"), F.count(F.lit(1)).alias("_n"))
             .withColumn("mean_total", exact_mean(F.col("_sum"), F.col("_n"), 6, scale=2)))
    joined = invoice.select("invoice_id", "total").crossJoin(F.broadcast(stats))
    return (joined.filter(F.col("total") * F.col("_n") > F.col("_sum"))
            .select("invoice_id", "total", "mean_total"))


def invoice_calendar_labels(invoice: DataFrame) -> DataFrame:
    """Each invoice's month and year labels, month start and padded weekday."""
    return invoice.select("invoice_id", month_label("invoice_date").alias("invoice_month"),
                          year_label("invoice_date").alias("invoice_year"),
                          month_start("invoice_date").alias("month_start"),
                          weekday_label("invoice_date").alias("invoice_day"))


def late_invoice_report(invoice: DataFrame, max_delay: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Invoices recorded more than ``max_delay`` after the purchase time."""
    delay = F.col("recorded_at") - F.col("invoice_date")
    return (invoice.filter(delay > F.lit(max_delay))
            .select("invoice_id", "invoice_date", "recorded_at", delay.alias("delay")))


def store_totals(invoice: DataFrame, invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    """One row of store-wide totals, each over its whole table, with no joins."""
    inv = invoice.agg(F.count(F.lit(1)).alias("number_of_invoices"), F.sum("total").alias("invoice_revenue"))
    lines = invoice_line.agg(F.count(F.lit(1)).alias("number_of_lines"),
                             F.sum("quantity").cast("bigint").alias("units_sold"),
                             F.sum(line_revenue()).cast("decimal(38,2)").alias("line_revenue"))
    tracks = track.agg(F.count(F.lit(1)).alias("number_of_tracks"))
    return inv.crossJoin(lines).crossJoin(tracks)


def invoice_size_histogram(invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Invoices counted by their number of lines, with each count's share of invoices (2 places).

    Every invoice row counts; one without lines has 0 lines.  Lines whose
    invoice does not exist are ignored.  Lines are counted per invoice by a
    map-side combined aggregate before the join with the invoices.
    """
    per_invoice = invoice_line.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_lines"))
    sized = invoice.select("invoice_id").join(per_invoice, "invoice_id", "left")
    grouped = sized.groupBy(F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines_per_invoice")).agg(
        F.count(F.lit(1)).alias("number_of_invoices"))
    return share_of_grouped_total(grouped, "number_of_invoices", "percentage_of_invoices", 2, 0)


def sales_cube(invoice_line: DataFrame, invoice: DataFrame, track: DataFrame, genre: DataFrame) -> DataFrame:
    """Lines, units, revenue, invoices and customers by year, billing country and genre, with all subtotals.

    A dimension that is summed over is NULL and flagged, so a missing country or genre stays apart.  An invoice
    has one customer, so lines are added up per invoice first and then per customer, for every level of subtotal.
    What is left to count at each level is one row for each customer.
    """
    names = track.select("track_id", "genre_id").dropDuplicates(["track_id"]).join(
        genre.select("genre_id", F.col("name").alias("genre_name")).dropDuplicates(["genre_id"]), "genre_id", "left")
    sums = ["n", "units", "revenue"]
    lines = invoice_line.select("invoice_id", "track_id", "quantity", line_revenue().alias("revenue")).join(
        names.select("track_id", "genre_name"), "track_id", "left").repartition("invoice_id")
    per_invoice = lines.groupBy("invoice_id", "genre_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    per_invoice = _with_subtotals(per_invoice, {"genre_name": "all_genres"}).groupBy("invoice_id", "genre_name", "all_genres").agg(
        *(F.sum(c).alias(c) for c in sums))
    # Repeated invoice rows repeat their lines, but are one invoice.
    heads = invoice.select("invoice_id", "customer_id", "billing_country", year_label("invoice_date").alias("sales_year")).repartition(
        "invoice_id").groupBy("invoice_id", "customer_id", "billing_country", "sales_year").agg(F.count(F.lit(1)).alias("times"))
    dims = ["sales_year", "billing_country", "genre_name", "all_genres"]
    per_customer = per_invoice.join(heads, "invoice_id").repartition("customer_id").groupBy("customer_id", *dims).agg(
        *(F.sum(F.col(c) * F.col("times")).alias(c) for c in sums), F.count(F.lit(1)).alias("invoices"))
    flags = ["all_years", "all_countries", "all_genres"]
    per_customer = _with_subtotals(per_customer, {"sales_year": "all_years", "billing_country": "all_countries"}).groupBy(
        "customer_id", *dims[:3], *flags).agg(*(F.sum(c).alias(c) for c in [*sums, "invoices"]))
    return per_customer.groupBy(*dims[:3], *flags).agg(
        F.sum("n").cast("bigint").alias("number_of_lines"), F.sum("units").cast("bigint").alias("units_sold"),
        F.sum("revenue").cast("decimal(38,2)").alias("line_revenue"), F.sum("invoices").alias("invoices"),
        F.count("customer_id").alias("customers"))


def _with_subtotals(rows: DataFrame, flags: dict[str, str]) -> DataFrame:
    """Each row once for every choice of dimensions to sum over; those are NULL and their flag is true."""
    for dim, flag in flags.items():
        kept = [c for c in rows.columns if c != dim]
        each = F.array(F.struct(F.col(dim), F.lit(False).alias(flag)), F.struct(F.lit(None).cast(rows.schema[dim].dataType).alias(dim), F.lit(True).alias(flag)))
        rows = rows.select(*kept, F.inline(each))
    return rows
