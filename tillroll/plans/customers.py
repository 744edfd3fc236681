"""Customer analyses: rankings, purchase timing, lifetime and retention.

Every function takes the store tables as DataFrames and returns a lazy
DataFrame.  Facts are reduced per buyer before a buyer's name is attached, and
only invoices whose buyer exists count wherever a buyer is named, so an
orphan invoice can never take a place in a ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (display_name, interval_json, line_revenue, micros_between,
                                        month_label, year_label)
from tillroll.functions.numeric import exact_mean, percent
from tillroll.operators.ranking import dense_rank_global, ntile_global, top_k, top_levels
from tillroll.operators.sequences import with_previous
from tillroll.operators.shares import share_of_grouped_total
from tillroll.session import dealt, stored


def buyer_names(buyer: DataFrame, name_col: str = "customer_name") -> DataFrame:
    """``customer_id`` and the display name: first name, one space, last name."""
    return buyer.select("customer_id", display_name().alias(name_col))


def _known(buyer: DataFrame) -> DataFrame:
    """The ids of existing buyers, to join reduced facts with.

    A semi join would say the same, but Spark moves it below the aggregate, where it meets every invoice.
    """
    return buyer.select("customer_id").distinct()


def buyer_display_name(buyer: DataFrame) -> DataFrame:
    """Each buyer's display name; never NULL, text kept exactly as stored."""
    return buyer_names(buyer)


def _top_spenders(invoice: DataFrame, buyer: DataFrame, label, period_col: str, rank_col: str,
                  top_n: int) -> DataFrame:
    spend = (invoice.groupBy("customer_id", label("invoice_date").alias(period_col))
             .agg(F.sum("total").alias("total_spendings")))
    named = spend.join(buyer_names(buyer, "customer"), "customer_id")
    ranked = top_levels(named, [period_col], "total_spendings", top_n, rank_col)
    return ranked.select("customer_id", "customer", period_col, "total_spendings", rank_col)


def monthly_top_customers(invoice: DataFrame, buyer: DataFrame, top_n: int = 3) -> DataFrame:
    """Each month's buyers in the top ``top_n`` spend levels, ties kept."""
    return _top_spenders(invoice, buyer, month_label, "invoice_month", "monthly_customer_rank", top_n)


def yearly_top_customers(invoice: DataFrame, buyer: DataFrame, top_n: int = 3) -> DataFrame:
    """Each year's buyers in the top ``top_n`` spend levels, ties kept."""
    return _top_spenders(invoice, buyer, year_label, "invoice_year", "yearly_customer_rank", top_n)


def _gap_rows(invoice: DataFrame) -> DataFrame:
    """Every invoice with the time of the same customer's invoice just before it.

    The sequence is split by calendar day so that one very active buyer is
    spread over many tasks (see :func:`with_previous`).
    """
    inv = invoice.select("customer_id", "invoice_id", "invoice_date")
    seq = with_previous(inv, ["customer_id"], ["invoice_date", "invoice_id"], ["invoice_date"],
                        F.to_date("invoice_date"))
    return seq.filter(F.col("previous_invoice_date").isNotNull())


def purchase_gaps(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Every gap between a buyer's consecutive invoices, longest first."""
    gaps = _gap_rows(invoice).join(buyer_names(buyer), "customer_id")
    gaps = gaps.withColumn("time_diff_from_last_invoice",
                           F.col("invoice_date") - F.col("previous_invoice_date"))
    return (gaps.orderBy(F.col("time_diff_from_last_invoice").desc(), "customer_id", "invoice_date", "invoice_id")
            .select("customer_id", "customer_name", "invoice_date", "previous_invoice_date",
                    "time_diff_from_last_invoice"))


def purchase_gap_text(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """The gaps of :func:`purchase_gaps` written as JSON text."""
    gaps = _gap_rows(invoice).join(buyer.select("customer_id"), "customer_id")
    return gaps.select("customer_id", "invoice_date", "previous_invoice_date",
                       interval_json(micros_between("previous_invoice_date", "invoice_date")).alias("gap_json"))


def customer_longest_gap(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Each repeat buyer's longest gap; among equal gaps the earliest end wins."""
    gaps = _gap_rows(invoice).withColumn("_gap", F.col("invoice_date") - F.col("previous_invoice_date"))
    longest = gaps.groupBy("customer_id").agg(
        F.min_by(F.struct(F.col("previous_invoice_date").alias("gap_start"),
                          F.col("invoice_date").alias("gap_end"),
                          F.col("_gap").alias("longest_gap")),
                 F.struct(F.negative(F.col("_gap")), F.col("invoice_date"))).alias("_g"))
    return (longest.join(buyer_names(buyer), "customer_id")
            .select("customer_id", "customer_name", "_g.gap_start", "_g.gap_end", "_g.longest_gap"))


def top_average_invoice(invoice: DataFrame, buyer: DataFrame, top_n: int = 5) -> DataFrame:
    """Buyers whose mean invoice, rounded to 3 places, is in the top ``top_n`` levels."""
    per = invoice.groupBy("customer_id").agg(F.sum("total").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    named = (per.join(buyer_names(buyer, "customer"), "customer_id")
             .withColumn("total_avg", exact_mean(F.col("_sum"), F.col("_n"), 3, scale=2)))
    ranked = top_levels(named, [], "total_avg", top_n, "customer_rank")
    return (ranked.orderBy(F.col("total_avg").desc(), "customer_id")
            .select("customer_id", "customer", "total_avg", "customer_rank"))


def spending_declines(invoice: DataFrame, buyer: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` smallest changes of spend between a buyer's purchase moments.

    Spend is grouped by exact ``invoice_date`` (not by month) and labelled by
    month.  Rises and first purchases (NULL change) fill the list after the
    falls; ties go by customer id, then date.
    """
    groups = (invoice.groupBy("customer_id", "invoice_date").agg(F.sum("total").alias("monthly_spending"))
              .withColumn("invoice_month", month_label("invoice_date")))
    seq = with_previous(groups, ["customer_id"], ["invoice_date"], ["invoice_month", "monthly_spending"],
                        F.to_date("invoice_date"))
    seq = seq.withColumn("difference_previous_monthly_spending",
                         F.col("monthly_spending") - F.col("previous_monthly_spending"))
    named = seq.join(buyer_names(buyer), "customer_id")
    best = top_k(named, [F.col("difference_previous_monthly_spending").asc_nulls_last(),
                         F.col("customer_id").asc(), F.col("invoice_date").asc()], limit)
    return best.select("customer_id", "customer_name", "invoice_month", "monthly_spending",
                       "previous_invoice_month", "previous_monthly_spending",
                       "difference_previous_monthly_spending")


def monthly_spend_declines(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Every buyer-month whose spend fell below the buyer's previous month with purchases.

    After the monthly grouping a buyer has one row per active month, so the
    per-buyer window holds at most one row per calendar month.
    """
    months = (invoice.groupBy("customer_id", month_label("invoice_date").alias("invoice_month"))
              .agg(F.sum("total").alias("monthly_spending")))
    w = Window.partitionBy("customer_id").orderBy("invoice_month")
    seq = (months.withColumn("previous_invoice_month", F.lag("invoice_month").over(w))
           .withColumn("previous_monthly_spending", F.lag("monthly_spending").over(w))
           .filter(F.col("monthly_spending") < F.col("previous_monthly_spending"))
           .withColumn("difference_previous_monthly_spending",
                       F.col("monthly_spending") - F.col("previous_monthly_spending")))
    return (seq.join(buyer_names(buyer), "customer_id")
            .select("customer_id", "customer_name", "invoice_month", "monthly_spending",
                    "previous_invoice_month", "previous_monthly_spending",
                    "difference_previous_monthly_spending"))


def _invoice_counts(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    counts = invoice.groupBy("customer_id").agg(F.count(F.lit(1)).alias("number_of_purchases"))
    return counts.join(buyer_names(buyer, "least_frequent_customer"), "customer_id")


def least_frequent_customer(invoice: DataFrame, buyer: DataFrame, limit: int = 1) -> DataFrame:
    """The ``limit`` buyers with the fewest invoices; the lower id wins a tie."""
    best = top_k(_invoice_counts(invoice, buyer),
                 [F.col("number_of_purchases").asc(), F.col("customer_id").asc()], limit)
    return best.select("customer_id", "least_frequent_customer", "number_of_purchases")


def least_frequent_customers_tied(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """All buyers tied for the fewest invoices."""
    ranked = top_levels(_invoice_counts(invoice, buyer), [], "number_of_purchases", 1, "_r",
                        descending=False)
    return ranked.select("customer_id", "least_frequent_customer", "number_of_purchases")


def most_active_customers(invoice_line: DataFrame, invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Every buyer's number of purchased lines, densely ranked from most to fewest."""
    per_invoice = invoice_line.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_lines"))
    per_customer = (per_invoice.join(invoice.select("invoice_id", "customer_id"), "invoice_id")
                    .groupBy("customer_id").agg(F.sum("_lines").cast("bigint").alias("total_number_of_tracks")))
    named = per_customer.join(buyer_names(buyer), "customer_id")
    ranked = dense_rank_global(named, "total_number_of_tracks", "customer_rank", descending=True)
    return ranked.select("customer_id", "customer_name", "total_number_of_tracks", "customer_rank")


def _lifetimes(invoice: DataFrame) -> DataFrame:
    return invoice.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_invoice"), F.max("invoice_date").alias("last_invoice"),
        F.count(F.lit(1)).alias("number_of_invoices"))


def customer_lifetime(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Per buyer: first and last invoice, the span between them and the invoice count."""
    life = _lifetimes(invoice).join(buyer_names(buyer), "customer_id")
    return life.select("customer_id", "customer_name", "first_invoice", "last_invoice",
                       (F.col("last_invoice") - F.col("first_invoice")).alias("time_between_first_and_last_invoice"),
                       "number_of_invoices")


def _cadence(invoice: DataFrame, buyer: DataFrame, name_col: str) -> DataFrame:
    """Mean gap of every repeat buyer and its dense rank, shortest first.

    Consecutive gaps add up to last minus first, so the mean needs one
    aggregate per buyer and no sort of invoices.  The rank compares the exact
    mean: span in microseconds over the gap count as decimal(38,20), which
    separates any two different means of buyers with under 10^9 invoices.
    """
    life = _lifetimes(invoice).filter(F.col("number_of_invoices") >= 2)
    gaps = F.col("number_of_invoices") - 1
    span = F.col("last_invoice") - F.col("first_invoice")
    life = (life.withColumn("average_time_between_purchases", span / gaps)
            .withColumn("_mean_key", micros_between("first_invoice", "last_invoice").cast("decimal(18,0)")
                        / gaps.cast("decimal(19,0)")))
    named = life.join(buyer_names(buyer, name_col), "customer_id")
    return dense_rank_global(named, "_mean_key", "customer_rank_avg_time", descending=False)


def purchase_cadence(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Per repeat buyer: mean time between invoices, its rank, and the number of gaps."""
    ranked = _cadence(invoice, buyer, "concat")
    return ranked.select("customer_id", "concat", "average_time_between_purchases", "customer_rank_avg_time",
                         (F.col("number_of_invoices") - 1).alias("number_of_invoices"))


def purchase_cadence_full_count(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """As :func:`purchase_cadence`, with the full invoice count."""
    ranked = _cadence(invoice, buyer, "customer_name")
    return ranked.select("customer_id", "customer_name", "average_time_between_purchases",
                         "customer_rank_avg_time", "number_of_invoices")


def customer_value_summary(buyer: DataFrame, invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """One profile row per purchasing buyer: span, invoices, spend, lines, units, line revenue."""
    inv = invoice.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_invoice"), F.max("invoice_date").alias("last_invoice"),
        F.count(F.lit(1)).alias("number_of_invoices"), F.sum("total").alias("total_spent"))
    per_invoice = invoice_line.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
        F.sum(line_revenue()).alias("_revenue"))
    per_customer = (per_invoice.join(invoice.select("invoice_id", "customer_id"), "invoice_id")
                    .groupBy("customer_id").agg(F.sum("_lines").alias("lines_bought"),
                                                F.sum("_units").alias("units_bought"),
                                                F.sum("_revenue").alias("line_revenue")))
    out = (inv.join(buyer_names(buyer), "customer_id").join(per_customer, "customer_id", "left"))
    return out.select(
        "customer_id", "customer_name", "first_invoice", "last_invoice", "number_of_invoices", "total_spent",
        exact_mean(F.col("total_spent"), F.col("number_of_invoices"), 3, scale=2).alias("average_invoice"),
        F.coalesce(F.col("lines_bought"), F.lit(0)).cast("bigint").alias("lines_bought"),
        F.coalesce(F.col("units_bought"), F.lit(0)).cast("bigint").alias("units_bought"),
        F.coalesce(F.col("line_revenue"), F.lit(0)).cast("decimal(38,2)").alias("line_revenue"))


def dormant_buyers(buyer: DataFrame, invoice: DataFrame) -> DataFrame:
    """Buyers who appear on no invoice."""
    idle = buyer.join(invoice.select("customer_id").distinct(), "customer_id", "left_anti")
    return idle.select("customer_id", display_name().alias("customer_name"), "country")


def invoice_count_per_customer(invoice: DataFrame) -> DataFrame:
    """Invoices per customer id, whether or not the buyer exists."""
    return invoice.groupBy("customer_id").agg(F.count(F.lit(1)).alias("number_of_invoices"))


def revenue_by_customer_month(invoice: DataFrame) -> DataFrame:
    """Sum of invoice totals and invoice count per customer id and month."""
    return (invoice.groupBy("customer_id", month_label("invoice_date").alias("invoice_month"))
            .agg(F.sum("total").alias("total_spendings"), F.count(F.lit(1)).alias("number_of_invoices")))


def distinct_tracks_per_customer(invoice_line: DataFrame, invoice: DataFrame) -> DataFrame:
    """Distinct tracks and lines per customer id over lines whose invoice exists.

    There are nearly as many pairs of customer and track as lines, so both steps are dealt to tasks of bounded size.
    """
    rows = invoice_line.count()
    lines = dealt(invoice_line.select("invoice_id", "track_id"), rows, "invoice_id").join(
        invoice.select("invoice_id", "customer_id"), "invoice_id").select("customer_id", "track_id")
    bought = dealt(lines, rows, "customer_id", "track_id").groupBy("customer_id", "track_id").agg(F.count(F.lit(1)).alias("_lines"))
    return bought.groupBy("customer_id").agg(F.count("track_id").alias("distinct_tracks"), F.sum("_lines").alias("number_of_lines"))


def mean_lines_per_invoice(invoice_line: DataFrame, invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Per buyer, the exact mean number of lines over invoices that have lines."""
    per_invoice = invoice_line.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_lines"))
    per_customer = (per_invoice.join(invoice.select("invoice_id", "customer_id"), "invoice_id")
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("number_of_invoices"),
                                                F.sum("_lines").alias("_lines"))
                    .join(buyer.select("customer_id"), "customer_id"))
    return per_customer.select("customer_id", "number_of_invoices",
                               exact_mean(F.col("_lines"), F.col("number_of_invoices"), 3).alias("average_lines"))


def repeat_buyer_share_by_country(buyer: DataFrame, invoice: DataFrame) -> DataFrame:
    """Per buyer country, the share of purchasing buyers with two or more invoices."""
    counts = invoice.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    per = counts.join(buyer.select("customer_id", "country"), "customer_id")
    grouped = per.groupBy("country").agg(F.count(F.lit(1)).alias("buyers"),
                                         F.count(F.when(F.col("_n") >= 2, True)).alias("repeat_buyers"))
    return grouped.withColumn("repeat_percentage", percent(F.col("repeat_buyers"), F.col("buyers"), 2))


def _first_purchases(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    return (invoice.groupBy("customer_id").agg(F.min("invoice_date").alias("_first"))
            .join(_known(buyer), "customer_id"))


def new_vs_returning_revenue(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Per month, revenue of buyers' first purchases against repeat purchases.

    Invoices are added up per buyer and purchase time before they are
    joined to the buyer's first purchase time.
    """
    first = _first_purchases(invoice, buyer)
    inv = invoice.groupBy("customer_id", "invoice_date").agg(F.sum("total").alias("total")).join(first, "customer_id")
    is_new = F.col("invoice_date") == F.col("_first")
    zero = F.lit(0).cast("decimal(20,2)")
    revenue = (inv.groupBy(month_label("invoice_date").alias("invoice_month"))
               .agg(F.coalesce(F.sum(F.when(is_new, F.col("total"))), zero).cast("decimal(20,2)").alias("new_customer_revenue"),
                    F.coalesce(F.sum(F.when(~is_new, F.col("total"))), zero).cast("decimal(20,2)").alias("returning_customer_revenue")))
    newcomers = (first.groupBy(month_label("_first").alias("invoice_month"))
                 .agg(F.count(F.lit(1)).alias("new_customers")))
    out = revenue.join(newcomers, "invoice_month", "left")
    return out.select("invoice_month", F.coalesce(F.col("new_customers"), F.lit(0)).alias("new_customers"),
                      "new_customer_revenue", "returning_customer_revenue")


def _month_index(ts: str) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def cohort_retention(invoice: DataFrame, buyer: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active in each later month."""
    active = (invoice.select("customer_id", _month_index("invoice_date").alias("_m")).distinct()
              .join(_known(buyer), "customer_id"))
    cohorts = active.groupBy("customer_id").agg(F.min("_m").alias("_c"))
    sizes = cohorts.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = (active.join(cohorts, "customer_id")
           .groupBy("_c", (F.col("_m") - F.col("_c")).cast("int").alias("months_since_first"))
           .agg(F.count(F.lit(1)).alias("active_customers")))
    out = per.join(sizes, "_c")
    label = F.format_string("%04d-%02d", (F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"))
    return out.select(label.alias("cohort_month"), "months_since_first", "cohort_size", "active_customers",
                      percent(F.col("active_customers"), F.col("cohort_size"), 2).alias("retention_percentage"))


def support_rep_revenue(buyer: DataFrame, invoice: DataFrame) -> DataFrame:
    """Per support rep: purchasing buyers, invoices, revenue and share of revenue (2 places).

    Invoices count when their buyer exists; they are attributed to the
    buyer's ``support_rep_id`` (NULL forming one group).  The denominator is
    the revenue of all such invoices.  Invoices are reduced per buyer before
    the buyer table is joined.
    """
    per_buyer = invoice.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_rev"))
    attributed = per_buyer.join(buyer.select("customer_id", "support_rep_id"), "customer_id")
    grouped = attributed.groupBy("support_rep_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("_n").cast("bigint").alias("number_of_invoices"),
        F.sum("_rev").cast("decimal(20,2)").alias("revenue"))
    return share_of_grouped_total(grouped, "revenue", "percentage_of_revenue", 2, 2)


def customer_rfm_segments(invoice: DataFrame, buyer: DataFrame, tiles: int = 5) -> DataFrame:
    """Recency, frequency and spend of every purchasing buyer, each scored 1 to ``tiles`` by NTILE.

    Invoices count when their buyer exists.  ``recency_days`` is the number of
    calendar days from the buyer's last invoice to the latest invoice of the
    store; ``frequency`` counts invoices; ``monetary`` sums totals.  Scores
    are quantile groups in a total order that breaks ties by customer id:
    the most recent, most frequent and highest-spending buyers score
    ``tiles``.  ``rfm_segment`` joins the three scores as text, e.g. "545".
    Each score is an exact global NTILE computed without a one-task window.
    """
    per = stored(invoice.groupBy("customer_id").agg(F.max("invoice_date").alias("_last"),
                                                    F.count(F.lit(1)).alias("frequency"),
                                                    F.sum("total").alias("monetary"))
                 .join(_known(buyer), "customer_id"))
    latest = per.agg(F.max("_last").alias("_store_last"))
    per = (per.crossJoin(F.broadcast(latest))
           .withColumn("recency_days", F.datediff(F.to_date("_store_last"), F.to_date("_last")))
           .drop("_last", "_store_last"))
    scored = ntile_global(per, [F.col("recency_days").desc(), F.col("customer_id").asc()], tiles, "recency_score")
    scored = ntile_global(scored, [F.col("frequency").asc(), F.col("customer_id").asc()], tiles, "frequency_score")
    scored = ntile_global(scored, [F.col("monetary").asc(), F.col("customer_id").asc()], tiles, "monetary_score")
    segment = F.concat_ws("", *[F.col(c).cast("string") for c in ("recency_score", "frequency_score",
                                                                   "monetary_score")])
    return (scored.join(buyer_names(buyer), "customer_id")
            .select("customer_id", "customer_name", "recency_days", "frequency", "monetary", "recency_score",
                    "frequency_score", "monetary_score", segment.alias("rfm_segment")))
