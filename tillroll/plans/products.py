"""Product analyses: titles, lengths, genres, albums and tracks.

Invoice lines are reduced per track before any join with ``track``.  One hit
track sits on a large share of all lines; partial aggregation folds it into
one row per task, so the join that follows sees one row per track.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (DEFAULT_TITLE_BOUNDS, duration_band, line_revenue, month_label,
                                        title_band, whole_seconds)
from tillroll.functions.numeric import exact_mean, percent
from tillroll.operators.keywords import STOP_WORDS, title_vocabulary, word_matches
from tillroll.operators.ranking import dense_rank_global, top_k, top_levels
from tillroll.operators.shares import share_of_grouped_total, with_share


def sales_per_track(invoice_line: DataFrame) -> DataFrame:
    """Per ``track_id`` on lines: line count, units, revenue and sum of unit prices."""
    rev = line_revenue()
    return invoice_line.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum(rev).cast("decimal(38,2)").alias("revenue"), F.sum("unit_price").alias("price_sum"))


def title_length_sales(invoice_line: DataFrame, track: DataFrame,
                       bounds: Sequence[int] = DEFAULT_TITLE_BOUNDS) -> DataFrame:
    """Mean units per sold track (3 places) by title-length band, highest first."""
    sold = sales_per_track(invoice_line).select("track_id", "units").join(track.select("track_id", "name"), "track_id")
    bands = sold.groupBy(title_band(F.length("name"), bounds).alias("title_length")).agg(
        F.sum("units").alias("_units"), F.count(F.lit(1)).alias("_tracks"))
    return (bands.select("title_length", exact_mean(F.col("_units"), F.col("_tracks"), 3).alias("average_sale"))
            .orderBy(F.col("average_sale").desc(), "title_length"))


def track_length_band(track: DataFrame, bounds: Sequence[int] = DEFAULT_TITLE_BOUNDS) -> DataFrame:
    """Each track's title length in characters and its band."""
    n = F.length("name")
    return track.select("track_id", n.alias("name_length"), title_band(n, bounds).alias("title_length"))


def track_seconds(track: DataFrame) -> DataFrame:
    """Each track's length in whole seconds and its one-minute band."""
    s = whole_seconds("milliseconds")
    return track.select("track_id", s.alias("track_length_seconds"), duration_band(s).alias("lenth_category"))


def duration_histogram(track: DataFrame) -> DataFrame:
    """Catalogue tracks per one-minute band with percentages (2 places), highest first."""
    bands = track.groupBy(duration_band(whole_seconds("milliseconds")).alias("lenth_category")).agg(
        F.count(F.lit(1)).alias("number_of_tracks"))
    return (share_of_grouped_total(bands, "number_of_tracks", "percentage_of_total", 2, 0)
            .orderBy(F.col("percentage_of_total").desc(), "lenth_category"))


def title_vocabulary_counts(track: DataFrame, min_count: int = 25,
                            stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Cleaned title words with at least ``min_count`` occurrences over all tracks."""
    return title_vocabulary(track, min_count, stop_words)


def title_word_matches(track: DataFrame, min_count: int = 25, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Pairs of a frequent title word and a track whose title holds it as a whole word."""
    return word_matches(title_vocabulary(track, min_count, stop_words), track).select("words_in_tracks", "track_id")


def title_keyword_sales(track: DataFrame, invoice_line: DataFrame, min_count: int = 25,
                        stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Frequent title words with the sold tracks holding them and their units, most tracks first."""
    matches = word_matches(title_vocabulary(track, min_count, stop_words), track)
    sold = sales_per_track(invoice_line).select("track_id", "units")
    per_word = (matches.join(sold, "track_id").groupBy("words_in_tracks", "words_counted")
                .agg(F.count(F.lit(1)).alias("unique_track_count"), F.sum("units").cast("bigint").alias("total_sale")))
    return per_word.orderBy(F.col("unique_track_count").desc(), "words_in_tracks")


def _genre_sales(invoice_line: DataFrame, track: DataFrame, genre: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-track sales joined to existing genres, and the per-track sales of all lines."""
    per_track = sales_per_track(invoice_line)
    known = (per_track.join(track.select("track_id", "genre_id"), "track_id")
             .join(genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id"))
    return known, per_track


def genre_revenue_share(invoice_line: DataFrame, track: DataFrame, genre: DataFrame) -> DataFrame:
    """Line revenue per genre name and its share of all line revenue (2 places)."""
    known, per_track = _genre_sales(invoice_line, track, genre)
    grouped = known.groupBy("genre_name").agg(F.sum("revenue").cast("decimal(38,2)").alias("genre_sale_value"))
    total = per_track.agg(F.sum("revenue").alias("_all"))
    return (with_share(grouped, "genre_sale_value", total, "_all", "percentage_of_total_sale_value", 2, 2)
            .orderBy(F.col("percentage_of_total_sale_value").desc(), "genre_name"))


def genre_unit_share(invoice_line: DataFrame, track: DataFrame, genre: DataFrame) -> DataFrame:
    """Units per genre id and their share of all units (2 places)."""
    known, per_track = _genre_sales(invoice_line, track, genre)
    grouped = known.groupBy("genre_id", "genre_name").agg(F.sum("units").cast("bigint").alias("number_of_tracks_sold"))
    total = per_track.agg(F.sum("units").alias("_all"))
    return (with_share(grouped, "number_of_tracks_sold", total, "_all", "pertentage_of_market", 2, 0)
            .orderBy(F.col("pertentage_of_market").desc(), "genre_id"))


def duration_sales_correlation(invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    """Pearson correlation of whole track seconds with line revenue, one point per line.

    Each track contributes exact decimal sums (count, revenue, squared revenue),
    so the coefficient is built from exact co-moments and converted to double
    only at the end.  NULL with fewer than two points or a constant variable.
    """
    rev = line_revenue()
    per_track = invoice_line.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(rev).cast("decimal(38,2)").alias("_sy"),
        F.sum(rev * rev).cast("decimal(38,4)").alias("_syy"))
    pts = (per_track.join(track.filter(F.col("milliseconds").isNotNull()).select("track_id", "milliseconds"),
                          "track_id")
           .withColumn("_x", whole_seconds("milliseconds").cast("decimal(20,0)")))
    sums = pts.agg(
        F.sum("_n").cast("decimal(38,0)").alias("n"),
        F.sum(F.col("_x") * F.col("_n")).cast("decimal(38,0)").alias("sx"),
        F.sum(F.col("_x") * F.col("_x") * F.col("_n")).cast("decimal(38,0)").alias("sxx"),
        F.sum("_sy").cast("decimal(38,2)").alias("sy"),
        F.sum(F.col("_x") * F.col("_sy")).cast("decimal(38,2)").alias("sxy"),
        F.sum("_syy").cast("decimal(38,4)").alias("syy"))
    cov = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    var_x = (F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    var_y = (F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    corr = F.when((F.col("n") >= 2) & (var_x > 0) & (var_y > 0), cov / F.sqrt(var_x * var_y))
    return sums.select(corr.alias("track_length_sale_correlation"))


def top_albums(invoice_line: DataFrame, track: DataFrame, album: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` albums with the most line revenue; ties by album id."""
    per_album = (sales_per_track(invoice_line).select("track_id", "revenue")
                 .join(track.select("track_id", "album_id"), "track_id")
                 .join(album.select("album_id"), "album_id")
                 .groupBy("album_id").agg(F.sum("revenue").cast("decimal(38,2)").alias("total_album_revenue")))
    return top_k(per_album, [F.col("total_album_revenue").desc(), F.col("album_id").asc()], limit)


def top_selling_tracks(invoice_line: DataFrame, track: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` tracks with the most units; ties by track id."""
    sold = (sales_per_track(invoice_line).select("track_id", F.col("units").alias("units_sold"))
            .join(track.select("track_id", F.col("name").alias("track_name")), "track_id"))
    return top_k(sold, [F.col("units_sold").desc(), F.col("track_id").asc()], limit).select(
        "track_id", "track_name", "units_sold")


def track_rank_in_genre(invoice_line: DataFrame, track: DataFrame, top_n: int = 3) -> DataFrame:
    """Tracks in the top ``top_n`` unit levels of their genre id, ties kept."""
    sold = (sales_per_track(invoice_line).select("track_id", F.col("units").alias("units_sold"))
            .join(track.filter(F.col("genre_id").isNotNull()).select("track_id", "genre_id"), "track_id"))
    ranked = top_levels(sold, ["genre_id"], "units_sold", top_n, "track_rank")
    return ranked.select("genre_id", "track_id", "units_sold", "track_rank")


def mean_unit_price_per_genre(invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    """Exact mean price paid per line (4 places) by the genre id of the line's track."""
    per = (sales_per_track(invoice_line).select("track_id", "lines", "price_sum")
           .join(track.select("track_id", "genre_id"), "track_id")
           .groupBy("genre_id").agg(F.sum("lines").alias("number_of_lines"), F.sum("price_sum").alias("_price")))
    return per.select("genre_id", exact_mean(F.col("_price"), F.col("number_of_lines"), 4, scale=2)
                      .alias("average_unit_price"), "number_of_lines")


def _lines_with_invoice(invoice_line: DataFrame, invoice: DataFrame, *cols: str) -> DataFrame:
    return invoice_line.join(invoice.select("invoice_id", *cols), "invoice_id")


def top_genres_per_country(invoice_line: DataFrame, invoice: DataFrame, track: DataFrame, genre: DataFrame,
                           top_n: int = 3) -> DataFrame:
    """Per billing country, the genres in the top ``top_n`` revenue levels, ties kept."""
    lines = _lines_with_invoice(invoice_line, invoice, "billing_country").filter(
        F.col("billing_country").isNotNull())
    per_track = lines.groupBy("billing_country", "track_id").agg(F.sum(line_revenue()).alias("_rev"))
    per_genre = (per_track.join(track.select("track_id", "genre_id"), "track_id")
                 .join(genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")
                 .groupBy("billing_country", "genre_id", "genre_name")
                 .agg(F.sum("_rev").cast("decimal(38,2)").alias("genre_revenue")))
    ranked = top_levels(per_genre, ["billing_country"], "genre_revenue", top_n, "genre_rank")
    return ranked.select("billing_country", "genre_id", "genre_name", "genre_revenue", "genre_rank")


def genre_monthly_trend(invoice_line: DataFrame, invoice: DataFrame, track: DataFrame,
                        genre: DataFrame) -> DataFrame:
    """Line revenue per genre name and month, with the change from the genre's previous month."""
    lines = _lines_with_invoice(invoice_line, invoice, "invoice_date")
    per_track = lines.groupBy(month_label("invoice_date").alias("invoice_month"), "track_id").agg(
        F.sum(line_revenue()).alias("_rev"))
    per_genre = (per_track.join(track.select("track_id", "genre_id"), "track_id")
                 .join(genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")
                 .groupBy("genre_name", "invoice_month")
                 .agg(F.sum("_rev").cast("decimal(38,2)").alias("genre_revenue")))
    w = Window.partitionBy("genre_name").orderBy("invoice_month")
    return per_genre.withColumn("prev_month_diff",
                                (F.col("genre_revenue") - F.lag("genre_revenue").over(w)).cast("decimal(38,2)"))


def country_genre_revenue_share(invoice_line: DataFrame, invoice: DataFrame, track: DataFrame,
                                genre: DataFrame) -> DataFrame:
    """Per country, line revenue per genre name and its share of the country's line revenue."""
    lines = _lines_with_invoice(invoice_line, invoice, "billing_country").filter(
        F.col("billing_country").isNotNull())
    per_track = lines.groupBy("billing_country", "track_id").agg(F.sum(line_revenue()).alias("_rev"))
    totals = per_track.groupBy("billing_country").agg(F.sum("_rev").alias("_country"))
    per_genre = (per_track.join(track.select("track_id", "genre_id"), "track_id")
                 .join(genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")
                 .groupBy("billing_country", "genre_name")
                 .agg(F.sum("_rev").cast("decimal(38,2)").alias("genre_revenue")))
    out = per_genre.join(totals, "billing_country")
    return out.select("billing_country", "genre_name", "genre_revenue",
                      percent(F.col("genre_revenue"), F.col("_country"), 2, scale=2).alias("percentage_of_country"))


def line_revenue_rows(invoice_line: DataFrame) -> DataFrame:
    """Every invoice line with its revenue, identical lines kept."""
    return invoice_line.select("invoice_id", "track_id", "unit_price", "quantity",
                               line_revenue().alias("line_revenue"))


def invoice_line_detail(invoice_line: DataFrame, invoice: DataFrame, track: DataFrame,
                        genre: DataFrame) -> DataFrame:
    """Lines whose invoice and track exist, with invoice, track and genre fields and revenue."""
    lines = _lines_with_invoice(invoice_line, invoice, "customer_id", "invoice_date")
    detail = (lines.join(track.select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id"),
                         "track_id")
              .join(genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id", "left"))
    return detail.select("invoice_id", "customer_id", "invoice_date", "track_id", "track_name", "album_id",
                         "genre_id", "genre_name", "unit_price", "quantity", line_revenue().alias("line_revenue"))


def artist_revenue_share(invoice_line: DataFrame, track: DataFrame, album: DataFrame) -> DataFrame:
    """Line revenue per album artist, its share of all line revenue (2 places) and its dense rank.

    Lines count for an artist when their track and the track's album exist;
    artists are ``artist_name`` as stored, NULL forming one group.  The
    denominator is the revenue of every line, as for the genre shares.  The
    rank is over all artists without a one-task window.
    """
    per_track = sales_per_track(invoice_line)
    known = (per_track.join(track.select("track_id", "album_id"), "track_id")
             .join(album.select("album_id", "artist_name"), "album_id"))
    grouped = known.groupBy("artist_name").agg(F.sum("revenue").cast("decimal(38,2)").alias("artist_revenue"))
    total = per_track.agg(F.sum("revenue").alias("_all"))
    shared = with_share(grouped, "artist_revenue", total, "_all", "percentage_of_total", 2, 2)
    ranked = dense_rank_global(shared, "artist_revenue", "artist_rank", descending=True)
    return ranked.select("artist_name", "artist_revenue", "percentage_of_total", "artist_rank")


def promotion_discount_by_genre(invoice_line: DataFrame, track: DataFrame, genre: DataFrame) -> DataFrame:
    """Per genre name: lines, lines sold below list price, list and paid revenue, and the discount.

    Lines count when their track exists; tracks without a genre or with a
    genre id that names no genre row form the NULL group.  List revenue
    prices every unit at the track's list price; the discount is list minus
    paid revenue (negative where lines paid more than list).  Lines are
    first reduced per track and price paid, which folds the hit track into a
    few rows before the join.
    """
    per_price = invoice_line.groupBy("track_id", "unit_price").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").cast("bigint").alias("_units"))
    priced = per_price.join(track.select("track_id", "genre_id", F.col("unit_price").alias("_list")), "track_id")
    named = priced.join(genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id", "left")
    list_rev = F.col("_list") * F.col("_units")
    paid_rev = F.col("unit_price") * F.col("_units")
    out = named.groupBy("genre_name").agg(
        F.sum("_lines").cast("bigint").alias("number_of_lines"),
        F.sum(F.when(F.col("unit_price") < F.col("_list"), F.col("_lines")).otherwise(F.lit(0)))
        .cast("bigint").alias("promoted_lines"),
        F.sum(list_rev).cast("decimal(38,2)").alias("list_revenue"),
        F.sum(paid_rev).cast("decimal(38,2)").alias("paid_revenue"))
    return out.withColumn("discount", (F.col("list_revenue") - F.col("paid_revenue")).cast("decimal(38,2)"))


def composer_revenue(invoice_line: DataFrame, track: DataFrame) -> DataFrame:
    """Per composer as stored: sold tracks, units, line revenue and its share of all line revenue.

    Lines count for a composer when their track exists; tracks without a
    composer form the NULL group.  The denominator is the revenue of every
    line.  Lines are reduced per track before the join.
    """
    per_track = sales_per_track(invoice_line)
    grouped = (per_track.join(track.select("track_id", "composer"), "track_id")
               .groupBy("composer").agg(F.count(F.lit(1)).alias("tracks_sold"),
                                        F.sum("units").cast("bigint").alias("units_sold"),
                                        F.sum("revenue").cast("decimal(38,2)").alias("composer_revenue")))
    total = per_track.agg(F.sum("revenue").alias("_all"))
    return with_share(grouped, "composer_revenue", total, "_all", "percentage_of_total", 2, 2)
