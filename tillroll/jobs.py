"""Jobs: each reads the store tables it needs from a folder and runs one analysis.

Every job takes ``(spark, root)`` plus the analysis parameters with their
defaults, where ``root`` holds one ``<table>.parquet`` per store table.
Nothing is collected.  The report-style analyses also take ``csv_path``: given
one, the result is computed once, saved there as CSV (one file in the result's
order, or a folder of files where the result grows with the store) and returned.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import DEFAULT_TITLE_BOUNDS
from tillroll.operators.keywords import STOP_WORDS
from tillroll.plans import activity, approx, customers, identity, mining, products, quality, sales, summaries
from tillroll.session import checkpoint_root, stored
from tillroll.sources.csv_export import save_result
from tillroll.sources.schemas import TABLE_NAMES
from tillroll.sources.store import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _saved(spark: SparkSession, result: DataFrame, csv_path: str | None, *, grows: bool = False) -> DataFrame:
    """The result, saved first as CSV at ``csv_path`` when one is given.

    A result that has a row for every buyer or purchase ``grows`` with the store:
    it becomes a folder of files written in parallel, any other one a single file.
    """
    return save_result(spark, result, csv_path, single_file=not grows) if csv_path else result


# Customers -------------------------------------------------------------------

def monthly_top_customers(spark: SparkSession, root: str, top_n: int = 3,
                          csv_path: str | None = None) -> DataFrame:
    return _saved(spark, customers.monthly_top_customers(*_t(spark, root, "invoice", "buyer"), top_n=top_n), csv_path)


def yearly_top_customers(spark: SparkSession, root: str, top_n: int = 3) -> DataFrame:
    return customers.yearly_top_customers(*_t(spark, root, "invoice", "buyer"), top_n=top_n)


def purchase_gaps(spark: SparkSession, root: str,
                  csv_path: str | None = None) -> DataFrame:
    return _saved(spark, customers.purchase_gaps(*_t(spark, root, "invoice", "buyer")), csv_path, grows=True)


def purchase_gap_text(spark: SparkSession, root: str) -> DataFrame:
    return customers.purchase_gap_text(*_t(spark, root, "invoice", "buyer"))


def customer_longest_gap(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_longest_gap(*_t(spark, root, "invoice", "buyer"))


def top_average_invoice(spark: SparkSession, root: str, top_n: int = 5,
                        csv_path: str | None = None) -> DataFrame:
    return _saved(spark, customers.top_average_invoice(*_t(spark, root, "invoice", "buyer"), top_n=top_n), csv_path)


def spending_declines(spark: SparkSession, root: str, limit: int = 10,
                      csv_path: str | None = None) -> DataFrame:
    return _saved(spark, customers.spending_declines(*_t(spark, root, "invoice", "buyer"), limit=limit), csv_path)


def monthly_spend_declines(spark: SparkSession, root: str) -> DataFrame:
    return customers.monthly_spend_declines(*_t(spark, root, "invoice", "buyer"))


def least_frequent_customer(spark: SparkSession, root: str, limit: int = 1,
                            csv_path: str | None = None) -> DataFrame:
    return _saved(spark, customers.least_frequent_customer(*_t(spark, root, "invoice", "buyer"), limit=limit), csv_path)


def least_frequent_customers_tied(spark: SparkSession, root: str) -> DataFrame:
    return customers.least_frequent_customers_tied(*_t(spark, root, "invoice", "buyer"))


def most_active_customers(spark: SparkSession, root: str,
                          csv_path: str | None = None) -> DataFrame:
    result = customers.most_active_customers(*_t(spark, root, "invoice_line", "invoice", "buyer"))
    return _saved(spark, result, csv_path, grows=True)


def customer_lifetime(spark: SparkSession, root: str,
                      csv_path: str | None = None) -> DataFrame:
    return _saved(spark, customers.customer_lifetime(*_t(spark, root, "invoice", "buyer")), csv_path, grows=True)


def purchase_cadence(spark: SparkSession, root: str,
                     csv_path: str | None = None) -> DataFrame:
    return _saved(spark, customers.purchase_cadence(*_t(spark, root, "invoice", "buyer")), csv_path, grows=True)


def purchase_cadence_full_count(spark: SparkSession, root: str) -> DataFrame:
    return customers.purchase_cadence_full_count(*_t(spark, root, "invoice", "buyer"))


def customer_value_summary(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_value_summary(*_t(spark, root, "buyer", "invoice", "invoice_line"))


def dormant_buyers(spark: SparkSession, root: str) -> DataFrame:
    return customers.dormant_buyers(*_t(spark, root, "buyer", "invoice"))


def buyer_display_name(spark: SparkSession, root: str) -> DataFrame:
    return customers.buyer_display_name(*_t(spark, root, "buyer"))


def invoice_count_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return customers.invoice_count_per_customer(*_t(spark, root, "invoice"))


def revenue_by_customer_month(spark: SparkSession, root: str) -> DataFrame:
    return customers.revenue_by_customer_month(*_t(spark, root, "invoice"))


def distinct_tracks_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return customers.distinct_tracks_per_customer(*_t(spark, root, "invoice_line", "invoice"))


def mean_lines_per_invoice(spark: SparkSession, root: str) -> DataFrame:
    return customers.mean_lines_per_invoice(*_t(spark, root, "invoice_line", "invoice", "buyer"))


def repeat_buyer_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_buyer_share_by_country(*_t(spark, root, "buyer", "invoice"))


def new_vs_returning_revenue(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_vs_returning_revenue(*_t(spark, root, "invoice", "buyer"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(*_t(spark, root, "invoice", "buyer"))


def customer_rfm_segments(spark: SparkSession, root: str, tiles: int = 5) -> DataFrame:
    return customers.customer_rfm_segments(*_t(spark, root, "invoice", "buyer"), tiles=tiles)


def support_rep_revenue(spark: SparkSession, root: str) -> DataFrame:
    return customers.support_rep_revenue(*_t(spark, root, "buyer", "invoice"))


# Sales -----------------------------------------------------------------------

def monthly_sales_trend(spark: SparkSession, root: str,
                        csv_path: str | None = None) -> DataFrame:
    return _saved(spark, sales.monthly_sales_trend(*_t(spark, root, "invoice")), csv_path)


def yearly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return sales.yearly_sales_trend(*_t(spark, root, "invoice"))


def monthly_sales_share(spark: SparkSession, root: str,
                        csv_path: str | None = None) -> DataFrame:
    return _saved(spark, sales.monthly_sales_share(*_t(spark, root, "invoice")), csv_path)


def month_of_year_share(spark: SparkSession, root: str) -> DataFrame:
    return sales.month_of_year_share(*_t(spark, root, "invoice"))


def weekday_invoice_share(spark: SparkSession, root: str,
                          csv_path: str | None = None) -> DataFrame:
    return _saved(spark, sales.weekday_invoice_share(*_t(spark, root, "invoice")), csv_path)


def country_order_value(spark: SparkSession, root: str,
                        csv_path: str | None = None) -> DataFrame:
    return _saved(spark, sales.country_order_value(*_t(spark, root, "invoice")), csv_path)


def country_yoy_growth(spark: SparkSession, root: str, years: tuple[int, int] = (2023, 2024),
                       csv_path: str | None = None) -> DataFrame:
    return _saved(spark, sales.country_yoy_growth(*_t(spark, root, "invoice"), years=years), csv_path)


def country_growth_all_years(spark: SparkSession, root: str) -> DataFrame:
    return sales.country_growth_all_years(*_t(spark, root, "invoice"))


def countries_active_in_years(spark: SparkSession, root: str, years: Sequence[int] = (2023, 2024)) -> DataFrame:
    return sales.countries_active_in_years(*_t(spark, root, "invoice"), years=years)


def invoices_in_period(spark: SparkSession, root: str, first_day: str = "2023-01-01",
                       last_day: str = "2023-12-31") -> DataFrame:
    return sales.invoices_in_period(*_t(spark, root, "invoice"), first_day=first_day, last_day=last_day)


def invoices_in_countries(spark: SparkSession, root: str,
                          countries: Sequence[str] = ("USA", "Canada")) -> DataFrame:
    return sales.invoices_in_countries(*_t(spark, root, "invoice"), countries=countries)


def countries_with_min_invoices(spark: SparkSession, root: str, min_invoices: int = 100) -> DataFrame:
    return sales.countries_with_min_invoices(*_t(spark, root, "invoice"), min_invoices=min_invoices)


def billing_countries(spark: SparkSession, root: str) -> DataFrame:
    return sales.billing_countries(*_t(spark, root, "invoice"))


def invoices_above_average(spark: SparkSession, root: str) -> DataFrame:
    return sales.invoices_above_average(*_t(spark, root, "invoice"))


def invoice_calendar_labels(spark: SparkSession, root: str) -> DataFrame:
    return sales.invoice_calendar_labels(*_t(spark, root, "invoice"))


def late_invoice_report(spark: SparkSession, root: str,
                        max_delay: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    return sales.late_invoice_report(*_t(spark, root, "invoice"), max_delay=max_delay)


def store_totals(spark: SparkSession, root: str) -> DataFrame:
    return sales.store_totals(*_t(spark, root, "invoice", "invoice_line", "track"))


def invoice_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return sales.invoice_size_histogram(*_t(spark, root, "invoice", "invoice_line"))


# Products --------------------------------------------------------------------

def title_length_sales(spark: SparkSession, root: str, bounds: Sequence[int] = DEFAULT_TITLE_BOUNDS,
                       csv_path: str | None = None) -> DataFrame:
    result = products.title_length_sales(*_t(spark, root, "invoice_line", "track"), bounds=bounds)
    return _saved(spark, result, csv_path)


def track_length_band(spark: SparkSession, root: str, bounds: Sequence[int] = DEFAULT_TITLE_BOUNDS) -> DataFrame:
    return products.track_length_band(*_t(spark, root, "track"), bounds=bounds)


def track_seconds(spark: SparkSession, root: str) -> DataFrame:
    return products.track_seconds(*_t(spark, root, "track"))


def duration_histogram(spark: SparkSession, root: str,
                       csv_path: str | None = None) -> DataFrame:
    return _saved(spark, products.duration_histogram(*_t(spark, root, "track")), csv_path)


def title_vocabulary(spark: SparkSession, root: str, min_count: int = 25,
                     stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    return products.title_vocabulary_counts(*_t(spark, root, "track"), min_count=min_count, stop_words=stop_words)


def title_word_matches(spark: SparkSession, root: str, min_count: int = 25,
                       stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    return products.title_word_matches(*_t(spark, root, "track"), min_count=min_count, stop_words=stop_words)


def title_keyword_sales(spark: SparkSession, root: str, min_count: int = 25, stop_words: Sequence[str] = STOP_WORDS,
                        csv_path: str | None = None) -> DataFrame:
    result = products.title_keyword_sales(*_t(spark, root, "track", "invoice_line"), min_count=min_count,
                                          stop_words=stop_words)
    return _saved(spark, result, csv_path)


def genre_revenue_share(spark: SparkSession, root: str,
                        csv_path: str | None = None) -> DataFrame:
    return _saved(spark, products.genre_revenue_share(*_t(spark, root, "invoice_line", "track", "genre")), csv_path)


def genre_unit_share(spark: SparkSession, root: str,
                     csv_path: str | None = None) -> DataFrame:
    return _saved(spark, products.genre_unit_share(*_t(spark, root, "invoice_line", "track", "genre")), csv_path)


def duration_sales_correlation(spark: SparkSession, root: str,
                               csv_path: str | None = None) -> DataFrame:
    return _saved(spark, products.duration_sales_correlation(*_t(spark, root, "invoice_line", "track")), csv_path)


def top_albums(spark: SparkSession, root: str, limit: int = 10,
               csv_path: str | None = None) -> DataFrame:
    return _saved(spark, products.top_albums(*_t(spark, root, "invoice_line", "track", "album"), limit=limit), csv_path)


def top_selling_tracks(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return products.top_selling_tracks(*_t(spark, root, "invoice_line", "track"), limit=limit)


def track_rank_in_genre(spark: SparkSession, root: str, top_n: int = 3) -> DataFrame:
    return products.track_rank_in_genre(*_t(spark, root, "invoice_line", "track"), top_n=top_n)


def mean_unit_price_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return products.mean_unit_price_per_genre(*_t(spark, root, "invoice_line", "track"))


def top_genres_per_country(spark: SparkSession, root: str, top_n: int = 3) -> DataFrame:
    return products.top_genres_per_country(*_t(spark, root, "invoice_line", "invoice", "track", "genre"),
                                           top_n=top_n)


def genre_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return products.genre_monthly_trend(*_t(spark, root, "invoice_line", "invoice", "track", "genre"))


def country_genre_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return products.country_genre_revenue_share(*_t(spark, root, "invoice_line", "invoice", "track", "genre"))


def artist_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return products.artist_revenue_share(*_t(spark, root, "invoice_line", "track", "album"))


def composer_revenue(spark: SparkSession, root: str) -> DataFrame:
    return products.composer_revenue(*_t(spark, root, "invoice_line", "track"))


def promotion_discount_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return products.promotion_discount_by_genre(*_t(spark, root, "invoice_line", "track", "genre"))


def line_revenue(spark: SparkSession, root: str) -> DataFrame:
    return products.line_revenue_rows(*_t(spark, root, "invoice_line"))


def invoice_line_detail(spark: SparkSession, root: str) -> DataFrame:
    return products.invoice_line_detail(*_t(spark, root, "invoice_line", "invoice", "track", "genre"))


# Quality ---------------------------------------------------------------------

def load_store_tables(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Read the six tables with their schemas and report rows, duplicates and dangling rows.

    With ``report_path`` the report is also written there as a Parquet table.
    """
    tables = dict(zip(TABLE_NAMES, _t(spark, root, *TABLE_NAMES)))
    report = quality.load_report(tables)
    if report_path:
        report.write.mode("errorifexists").parquet(report_path)
        return spark.read.parquet(report_path)
    return report


def line_reference_quarantine(spark: SparkSession, root: str, clean_path: str | None = None,
                              quarantine_path: str | None = None) -> DataFrame:
    """Quarantined invoice lines; with paths, clean and quarantined lines are written as two tables."""
    flagged = quality.flag_line_references(*_t(spark, root, "invoice_line", "invoice", "track"))
    if clean_path and quarantine_path:
        flagged = stored(flagged)
        quality.clean_lines(flagged).write.mode("errorifexists").parquet(clean_path)
        quality.quarantined_lines(flagged).write.mode("errorifexists").parquet(quarantine_path)
        return spark.read.parquet(quarantine_path)
    return quality.quarantined_lines(flagged)


def header_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.header_line_reconciliation(*_t(spark, root, "invoice", "invoice_line"))


def billing_country_cleanup(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """The spelling that stands for each billing country; with a path, all invoices are written with it."""
    [invoice] = _t(spark, root, "invoice")
    spellings = quality.country_spellings(invoice)
    if clean_path:
        spellings = stored(spellings)
        quality.with_clean_country(invoice, spellings).write.mode("errorifexists").parquet(clean_path)
    return spellings


# Patterns ------------------------------------------------------------------------

def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_cube(*_t(spark, root, "invoice_line", "invoice", "track", "genre"))


def track_association_rules(spark: SparkSession, root: str, min_support: float = 0.001, min_confidence: float = 0.1) -> DataFrame:
    return mining.track_association_rules(*_t(spark, root, "invoice_line"), min_support=min_support, min_confidence=min_confidence)


def track_recommendations(spark: SparkSession, root: str, top_n: int = 10, neighbours: int = 20, min_shared: int = 2) -> DataFrame:
    return mining.track_recommendations(*_t(spark, root, "invoice_line", "invoice", "buyer", "track"), top_n=top_n,
                                        neighbours=neighbours, min_shared=min_shared)


def buyer_taste_segments(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    return mining.buyer_taste_segments(*_t(spark, root, "invoice_line", "invoice", "buyer", "track"), k=k)


def genre_demand_forecast(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 1, 1), horizon: int = 12) -> DataFrame:
    return mining.genre_demand_forecast(*_t(spark, root, "invoice_line", "invoice", "track", "genre"), cutoff=cutoff, horizon=horizon)


def buyer_churn_risk(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2025, 7, 1), horizon: int = 180) -> DataFrame:
    return mining.buyer_churn_risk(*_t(spark, root, "invoice", "buyer"), cutoff=cutoff, horizon=horizon)


def buyer_value_forecast(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2025, 7, 1), horizon: int = 180) -> DataFrame:
    return mining.buyer_value_forecast(*_t(spark, root, "invoice", "buyer"), cutoff=cutoff, horizon=horizon)


# Activity ------------------------------------------------------------------------

def purchase_click_attribution(spark: SparkSession, root: str, window: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    return activity.purchase_click_attribution(*_t(spark, root, "events"), window=window)


def trailing_spend(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    return activity.trailing_spend(*_t(spark, root, "invoice"), days=days)


def active_buyers_per_day(spark: SparkSession, root: str) -> DataFrame:
    return activity.active_buyers_per_day(*_t(spark, root, "invoice", "buyer"))


def buyer_identity_match(spark: SparkSession, root: str, max_edits: int = 2) -> DataFrame:
    return identity.buyer_identity_match(*_t(spark, root, "buyer", "signup"), max_edits=max_edits)


def next_genre_sequences(spark: SparkSession, root: str, min_support: float = 0.3) -> DataFrame:
    return mining.next_genre_sequences(*_t(spark, root, "invoice_line", "invoice", "buyer", "track", "genre"), min_support=min_support)


# Stored summaries ----------------------------------------------------------------

def _new_table(spark: SparkSession, name: str) -> str:
    """A new folder in the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def monthly_sales_refresh(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2025, 7, 1),
                          table_path: str | None = None) -> DataFrame:
    """Store the monthly sales known at ``cutoff``, then refresh them with the invoices recorded since.

    The table is written to ``table_path``, by default a new folder in the shared checkpoint folder.
    """
    table_path = table_path or _new_table(spark, "monthly-sales")
    invoice, = _t(spark, root, "invoice")
    known = F.col("recorded_at") < F.lit(cutoff).cast("timestamp_ntz")
    summaries.store_monthly_sales(invoice.where(known), table_path)
    return summaries.refresh_monthly_sales(invoice, invoice.where(~known), table_path)


def buyer_reach(spark: SparkSession, root: str, summary_path: str | None = None) -> DataFrame:
    """Store sketches of each day's buyers by country, and answer every run of months from them alone."""
    summary_path = summary_path or _new_table(spark, "buyer-reach")
    summaries.store_reach(*_t(spark, root, "invoice"), summary_path)
    return summaries.reach_by_period(spark.read.parquet(summary_path))


# Approximate summaries ---------------------------------------------------------

def approx_distinct_buyers_per_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_buyers_per_month(*_t(spark, root, "invoice"))


def approx_distinct_tracks_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_tracks_per_genre(*_t(spark, root, "invoice_line", "track"))


def approx_invoice_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_invoice_total_quantiles(*_t(spark, root, "invoice"))


def approx_frequent_tracks(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    return approx.approx_frequent_tracks(*_t(spark, root, "invoice_line"), min_share=min_share)


# Export ------------------------------------------------------------------------

def result_csv_export(spark: SparkSession, root: str, out_path: str,
                      analysis: str = "purchase_cadence") -> DataFrame:
    """Save one analysis result as a single CSV file at ``out_path`` and read it back.

    ``analysis`` names any job of this module that needs only ``(spark, root)``.
    The returned DataFrame is the file's content, every column as text.
    """
    from tillroll.sources.csv_export import export_csv, read_csv

    result = globals()[analysis](spark, root)
    export_csv(spark, result, out_path, single_file=True)
    return read_csv(spark, out_path)
