"""Association rules against counting every set, and models against what they have to reach on the sample tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import table
from tests.compare import duckdb_rows
from tillroll import jobs
from tillroll.plans import quality
from tillroll.sources.store import read_table


def test_cleaning_countries_again_changes_nothing(spark, data_dir, scratch_dir):
    path = str(scratch_dir / "clean")
    rows = jobs.billing_country_cleanup(spark, str(data_dir / "odd"), clean_path=path)
    invoice, clean = read_table(spark, str(data_dir / "odd"), "invoice"), spark.read.parquet(path)
    assert clean.count() == invoice.count() == rows.agg(F.sum("number_of_invoices")).first()[0]
    assert clean.drop("billing_country").exceptAll(invoice.drop("billing_country")).isEmpty()
    assert quality.country_spellings(clean).where("not billing_country <=> clean_country").isEmpty()


def test_taste_segments_are_tight_and_near(spark, data_dir):
    root = str(data_dir / "sf0.1")
    got = jobs.buyer_taste_segments(spark, root).toPandas().set_index("customer_id")
    assert got.segment.nunique() == 8
    lines = read_table(spark, root, "invoice_line").join(read_table(spark, root, "track").where("genre_id is not null"), "track_id").join(
        read_table(spark, root, "invoice"), "invoice_id").join(read_table(spark, root, "buyer").select("customer_id"), "customer_id")
    profile = lines.groupBy("customer_id").pivot("genre_id").count().toPandas().fillna(0).set_index("customer_id")
    assert (profile.sum(axis=1) == got.lines_counted.loc[profile.index]).all() and len(profile) == len(got)
    profile = profile.div(profile.sum(axis=1), axis=0)
    segment = got.segment.loc[profile.index]
    centres = profile.groupby(segment).mean()
    distance = {s: ((profile - c) ** 2).sum(axis=1) for s, c in centres.iterrows()}
    own = sum(distance[s].where(segment == s, 0) for s in distance)
    nearest = sum((distance[s] < own - 1e-12) for s in distance) > 0
    assert nearest.mean() <= 0.02
    assert own.sum() <= 0.8 * ((profile - profile.mean()) ** 2).sum(axis=1).sum()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_same_month_a_year_before(spark, data_dir, folder):
    root = str(data_dir / folder)
    got = jobs.genre_demand_forecast(spark, root).toPandas().set_index(["genre_id", "month"]).expected_units
    lines = read_table(spark, root, "invoice_line").join(read_table(spark, root, "track").select("track_id", "genre_id"), "track_id").join(
        read_table(spark, root, "invoice"), "invoice_id")

    def units(rows, shift):
        month = F.date_format(F.add_months("invoice_date", shift), "yyyy-MM").alias("month")
        found = rows.groupBy("genre_id", month).agg(F.sum("quantity").alias("units")).toPandas().set_index(["genre_id", "month"]).units
        return found.reindex(got.index).fillna(0).astype(float)

    actual = units(lines, 0)
    before = units(lines.where("invoice_date < '2025-01-01' and recorded_at < '2025-01-01'"), 12)
    assert len(got) % 12 == 0 and (got >= 0).all()
    assert (got - actual).abs().mean() <= (before - actual).abs().mean()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_next_genres_equal_following_every_buyer(spark, data_dir, folder):
    root = str(data_dir / folder)
    rows = duckdb_rows(data_dir / folder, """
        SELECT DISTINCT i.customer_id, i.invoice_date, g.name FROM invoice_line l JOIN invoice i USING (invoice_id) JOIN buyer b USING (customer_id)
        JOIN track t USING (track_id) JOIN genre g USING (genre_id) WHERE g.name IS NOT NULL""")
    bought = defaultdict(lambda: defaultdict(list))
    for customer, date, genre in sorted(rows):
        bought[customer][genre].append(date)
    level = defaultdict(dict)
    for customer, genres in bought.items():
        for genre, dates in genres.items():
            level[genre,][customer] = dates[0]
    names, followers = {g for genres in bought.values() for g in genres}, {}
    while level := {s: at for s, at in level.items() if len(at) / len(bought) >= 0.3}:
        followers |= {s: len(at) for s, at in level.items()}
        grown = defaultdict(dict)
        for sequence, at in level.items():
            for genre in names:
                for customer, end in at.items():
                    later = [d for d in bought[customer].get(genre, []) if d > end]
                    if later:
                        grown[*sequence, genre][customer] = min(later)
        level = grown
    expected = {(s[:-1], s[-1]): (n, n / len(bought), n / followers[s[:-1]]) for s, n in followers.items() if len(s) > 1}
    found = jobs.next_genre_sequences(spark, root).collect()
    assert {(tuple(r["earlier_genres"]), r["next_genre"]): tuple(r)[2:] for r in found} == expected
    assert len(found) == len(expected)
