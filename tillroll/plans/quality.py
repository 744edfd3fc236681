"""Data-quality jobs: what was read, what is duplicated, what points nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_revenue
from tillroll.sources.schemas import REFERENCES, TABLE_NAMES


def _flag_missing(df: DataFrame, column: str, target: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: ``column`` is not NULL and names no row of ``target``.

    The key set is deduplicated first, so the join never multiplies rows.
    """
    keys = target.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct() \
        .withColumn("_found", F.lit(True))
    joined = df.join(keys, df[column] == keys["_key"], "left")
    return joined.withColumn(flag, F.col(column).isNotNull() & F.col("_found").isNull()).drop("_key", "_found")


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per store table: rows read, exact duplicate rows, rows with a dangling reference.

    Nothing is dropped or repaired.  Duplicates compare all columns with NULLs
    equal.  A row is dangling when at least one of its non-NULL references
    names no row of the referenced table.

    Each table is read once: its rows are first grouped on all columns with a
    count (a map-side combined aggregate), and the reference checks run on
    those distinct rows, weighted by their counts.  Repeated rows therefore
    cost the reference joins nothing.
    """
    parts = []
    for name in TABLE_NAMES:
        df = tables[name]
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        flags = []
        for i, (_, column, target, key) in enumerate(r for r in REFERENCES if r[0] == name):
            flag = "_dangling_%d" % i
            distinct = _flag_missing(distinct, column, tables[target], key, flag)
            flags.append(F.col(flag))
        dangling = F.lit(False)
        for f in flags:
            dangling = dangling | f
        parts.append(distinct.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_read"),
            (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
            F.coalesce(F.sum(F.when(dangling, F.col("_n"))), F.lit(0)).cast("bigint").alias("dangling_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_line_references(invoice_line: DataFrame, invoice: DataFrame, track: DataFrame) -> DataFrame:
    """Every invoice line with ``missing_invoice`` and ``missing_track`` flags."""
    flagged = _flag_missing(invoice_line, "invoice_id", invoice, "invoice_id", "missing_invoice")
    flagged = _flag_missing(flagged, "track_id", track, "track_id", "missing_track")
    return flagged.select("invoice_id", "track_id", "unit_price", "quantity", "missing_invoice", "missing_track")


def quarantined_lines(flagged: DataFrame) -> DataFrame:
    """Lines whose invoice or track does not exist, with the reasons."""
    return flagged.filter(F.col("missing_invoice") | F.col("missing_track"))


def clean_lines(flagged: DataFrame) -> DataFrame:
    """Every other line, unchanged, repeats included."""
    return flagged.filter(~(F.col("missing_invoice") | F.col("missing_track"))).select(
        "invoice_id", "track_id", "unit_price", "quantity")


def header_line_reconciliation(invoice: DataFrame, invoice_line: DataFrame) -> DataFrame:
    """Invoices whose header total differs from the sum of their lines' revenue."""
    per_invoice = invoice_line.groupBy("invoice_id").agg(F.sum(line_revenue()).alias("_lines"))
    joined = invoice.select("invoice_id", "total").join(per_invoice, "invoice_id", "left")
    line_total = F.coalesce(F.col("_lines"), F.lit(0)).cast("decimal(38,2)")
    return (joined.withColumn("line_total", line_total)
            .filter(F.col("total") != F.col("line_total"))
            .select("invoice_id", "total", "line_total",
                    (F.col("total") - F.col("line_total")).cast("decimal(38,2)").alias("difference")))


def country_spellings(invoice: DataFrame) -> DataFrame:
    """Every stored billing country, the one spelling that stands for it, and its number of invoices.

    Spellings name one country if they differ in case and outer blanks only.  The most frequent one, without
    those blanks, stands for all; of equally frequent ones the first in code point order.
    """
    counts = invoice.groupBy("billing_country").agg(F.count(F.lit(1)).alias("number_of_invoices"))
    spelling = F.regexp_replace("billing_country", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    counts = counts.withColumn("spelling", F.when(spelling != "", spelling)).withColumn("country", F.lower("spelling"))
    best = counts.where("country is not null").groupBy("country", "spelling").agg(F.sum("number_of_invoices").alias("n")).groupBy(
        "country").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("clean_country"))
    return counts.join(best, "country", "left").select("billing_country", "clean_country", "number_of_invoices")


def with_clean_country(invoice: DataFrame, spellings: DataFrame) -> DataFrame:
    """The invoices with each billing country replaced by the spelling that stands for it."""
    clean = spellings.where("clean_country is not null").select("billing_country", "clean_country")
    return invoice.join(clean, "billing_country", "left").withColumn("billing_country", F.col("clean_country")).select(*invoice.columns)
