"""Exact cases on small made-up tables: ties, NULL order, bands, orphans and rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.builders import money, table, ts
from tillroll.plans import customers, products, sales


def buyers(spark, ids, names=None):
    names = names or {}
    return table(spark, "buyer", [{"customer_id": i, "first_name": names.get(i, ("F%d" % i, "L"))[0],
                                   "last_name": names.get(i, ("F%d" % i, "L"))[1]} for i in ids])


def invoices(spark, rows):
    return table(spark, "invoice", [
        {"invoice_id": i, "customer_id": c, "invoice_date": ts(d), "total": money(t), "billing_country": k,
         "recorded_at": ts(d)} for i, (c, d, t, k) in enumerate(rows, start=1)])


def test_display_name_keeps_space_for_null_parts(spark):
    b = table(spark, "buyer", [{"customer_id": 1, "first_name": "Ada", "last_name": None},
                               {"customer_id": 2, "first_name": None, "last_name": None},
                               {"customer_id": 3, "first_name": " Zoë", "last_name": "Ng "}])
    got = {r.customer_id: r.customer_name for r in customers.buyer_display_name(b).collect()}
    assert got == {1: "Ada ", 2: " ", 3: " Zoë Ng "}


def test_monthly_top_keeps_tied_levels_and_drops_orphans(spark):
    rows = [(1, "2024-03-02", "13.86", "X"), (2, "2024-03-05", "8.91", "X"), (3, "2024-03-07", "1.98", "X"),
            (4, "2024-03-09", "1.98", "X"), (5, "2024-03-10", "0.99", "X"), (99, "2024-03-11", "50.00", "X")]
    got = customers.monthly_top_customers(invoices(spark, rows), buyers(spark, [1, 2, 3, 4, 5])).collect()
    assert sorted((r.customer_id, r.monthly_customer_rank) for r in got) == [(1, 1), (2, 2), (3, 3), (4, 3)]


def test_monthly_trend_skips_missing_months(spark):
    rows = [(1, "2024-01-10", "10.00", "X"), (1, "2024-03-10", "7.00", "X")]
    got = sales.monthly_sales_trend(invoices(spark, rows)).collect()
    assert [(r.month, r.prev_month_spending_diff) for r in got] == [("2024-01", None), ("2024-03", money("-3.00"))]


def test_spending_declines_grain_and_null_order(spark):
    rows = [(1, "2024-01-05", "10.00", "X"), (1, "2024-01-20", "4.00", "X"), (1, "2024-02-10", "9.00", "X")]
    got = customers.spending_declines(invoices(spark, rows), buyers(spark, [1])).collect()
    assert [r.difference_previous_monthly_spending for r in got] == [money("-6.00"), money("5.00"), None]
    assert [r.invoice_month for r in got] == ["2024-01", "2024-02", "2024-01"]


def test_title_bands_and_unsold_tracks(spark):
    names = {1: "x" * 10, 2: "x" * 11, 3: None, 4: "x" * 101, 5: "y" * 9}
    track = table(spark, "track", [{"track_id": i, "name": n, "unit_price": money("0.99")} for i, n in names.items()])
    band = {r.track_id: r.title_length for r in products.track_length_band(track).collect()}
    assert band == {1: "very short", 2: "short", 3: "very long", 4: "very long", 5: "very short"}
    lines = table(spark, "invoice_line", [{"invoice_id": 1, "track_id": 1, "unit_price": money("0.99"), "quantity": 4}])
    got = {r.title_length: r.average_sale for r in products.title_length_sales(lines, track).collect()}
    assert got == {"very short": Decimal("4.000")}


def test_duration_bands_truncate_toward_zero(spark):
    ms = {1: 59999, 2: 60000, 3: 299999, 4: 300000, 5: None, 6: -1500, 7: 0}
    track = table(spark, "track",
                  [{"track_id": i, "milliseconds": m, "unit_price": money("0.99")} for i, m in ms.items()])
    got = {r.track_id: (r.track_length_seconds, r.lenth_category) for r in products.track_seconds(track).collect()}
    assert got[1] == (59, "Less than 1 minute")
    assert got[2] == (60, "Between 1 and 2 minutes")
    assert got[3] == (299, "Between 4 and 5 minutes")
    assert got[4] == (300, "Over 5 minutes")
    assert got[5] == (None, "Over 5 minutes")
    assert got[6] == (-1, "Over 5 minutes")
    assert got[7] == (0, "Less than 1 minute")
    hist = {r.lenth_category: r.number_of_tracks for r in products.duration_histogram(track).collect()}
    assert sum(hist.values()) == 7


def test_mean_is_rounded_once(spark):
    rows = [(1, "2024-01-01", "1.00", "X")] + [(1, "2024-01-02", "0.00", "X")] * 2000
    rows += [(2, "2024-01-01", "1.00", "X")] * 1 + [(2, "2024-01-02", "0.00", "X")] * 2
    rows += [(3, "2024-01-01", "3.33", "X")] + [(3, "2024-01-02", "0.00", "X")] * 9
    got = {r.customer_id: (r.total_avg, r.customer_rank)
           for r in customers.top_average_invoice(invoices(spark, rows), buyers(spark, [1, 2, 3])).collect()}
    assert got[1] == (Decimal("0.000"), 2)
    assert got[2] == (Decimal("0.333"), 1) and got[3] == (Decimal("0.333"), 1)


def test_country_mean_keeps_sixteen_places(spark):
    totals = ["5.00"] * 12 + ["15.26"]
    rows = [(1, "2024-01-01", t, "Chile") for t in totals]
    got = sales.country_order_value(invoices(spark, rows)).collect()
    assert got[0].average_total_sale == Decimal("5.7892307692307692")
    assert got[0].total_sale_percentrage_of_market == Decimal("100.00")


def test_genre_shares_use_all_lines_as_denominator(spark):
    track = table(spark, "track", [{"track_id": 1, "genre_id": 1, "unit_price": money("1")},
                                   {"track_id": 2, "genre_id": None, "unit_price": money("1")},
                                   {"track_id": 3, "genre_id": 2, "unit_price": money("1")}])
    genre = table(spark, "genre", [{"genre_id": 1, "name": "Rock"}, {"genre_id": 2, "name": "Rock"}])
    lines = table(spark, "invoice_line", [
        {"invoice_id": 1, "track_id": 1, "unit_price": money("1.00"), "quantity": 2},
        {"invoice_id": 1, "track_id": 3, "unit_price": money("1.00"), "quantity": 1},
        {"invoice_id": 1, "track_id": 2, "unit_price": money("1.00"), "quantity": 1}])
    rev = products.genre_revenue_share(lines, track, genre).collect()
    assert [(r.genre_name, r.genre_sale_value, r.percentage_of_total_sale_value) for r in rev] == [
        ("Rock", Decimal("3.00"), Decimal("75.00"))]
    units = products.genre_unit_share(lines, track, genre).collect()
    assert sorted((r.genre_id, r.number_of_tracks_sold) for r in units) == [(1, 2), (2, 1)]


def test_correlation_of_constant_is_null(spark):
    track = table(spark, "track", [{"track_id": i, "milliseconds": 1000 * i, "unit_price": money("1")} for i in (1, 2)])
    lines = table(spark, "invoice_line", [{"invoice_id": 1, "track_id": i, "unit_price": money("0.99"), "quantity": 1}
                                          for i in (1, 2)])
    assert products.duration_sales_correlation(lines, track).collect()[0][0] is None


def test_correlation_matches_pearson(spark):
    pts = [(1, 61000, "0.99", 1), (2, 125000, "1.99", 2), (3, 250500, "0.49", 3), (1, 61000, "0.99", 2)]
    track = table(spark, "track", [{"track_id": t, "milliseconds": m, "unit_price": money("1")} for t, m, _, _ in pts])
    track = track.dropDuplicates(["track_id"])
    lines = table(spark, "invoice_line", [{"invoice_id": 1, "track_id": t, "unit_price": money(p), "quantity": q}
                                          for t, _, p, q in pts])
    xs = [m // 1000 for _, m, _, _ in pts]
    ys = [float(Decimal(p) * q) for _, _, p, q in pts]
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    expected = cov / (sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys)) ** 0.5
    got = products.duration_sales_correlation(lines, track).collect()[0][0]
    assert abs(got - expected) < 1e-12


def test_growth_labels_order_and_eligibility(spark):
    rows = [(1, "2023-02-01", "1.98", "A"), (1, "2024-02-01", "22.77", "A"),
            (1, "2023-02-01", "12.87", "B"), (1, "2024-02-01", "19.83", "B"),
            (1, "2023-02-01", "42.61", "C"), (1, "2024-02-01", "36.66", "C"),
            (1, "2024-02-01", "5.00", "D"), (1, "2023-02-01", "1.00", None), (1, "2024-02-01", "1.00", None),
            (1, "2023-02-01", "0.00", "E"), (1, "2024-02-01", "5.00", "E")]
    got = sales.country_yoy_growth(invoices(spark, rows)).collect()
    assert [(r.billing_country, r.sales_growth) for r in got] == [
        ("A", "1050.0%"), ("B", "54.1%"), ("C", "-14.0%"), ("E", None)]


def test_purchase_timelines(spark):
    dates = {1: ["2022-03-11", "2022-06-13", "2022-09-15", "2023-05-06", "2024-10-27", "2024-12-07", "2025-08-07"],
             59: ["2021-04-05", "2021-07-08", "2022-02-26", "2023-08-20", "2023-09-30", "2024-05-30"],
             23: ["2021-01-11", "2021-09-11", "2023-04-18", "2023-07-21", "2023-10-23", "2024-06-12", "2025-12-04"]}
    rows = [(c, d + " 00:00:00", "1.00", "X") for c, ds in dates.items() for d in ds]
    inv, b = invoices(spark, rows), buyers(spark, [1, 59, 23, 7])
    life = {r.customer_id: (r.time_between_first_and_last_invoice, r.number_of_invoices)
            for r in customers.customer_lifetime(inv, b).collect()}
    assert life == {1: (dt.timedelta(days=1245), 7), 59: (dt.timedelta(days=1151), 6), 23: (dt.timedelta(days=1788), 7)}
    cad = {r.customer_id: (r.average_time_between_purchases, r.customer_rank_avg_time, r.number_of_invoices)
           for r in customers.purchase_cadence(inv, b).collect()}
    assert cad == {1: (dt.timedelta(days=207, hours=12), 1, 6), 59: (dt.timedelta(days=230, hours=4, minutes=48), 2, 5),
                   23: (dt.timedelta(days=298), 3, 6)}
    gaps = customers.purchase_gaps(inv, b).collect()
    assert len(gaps) == 17 and gaps[0].time_diff_from_last_invoice == dt.timedelta(days=584)
    assert customers.least_frequent_customer(inv, b).collect()[0].customer_id == 59
    text = {r.gap_json for r in customers.purchase_gap_text(inv, b).collect()}
    assert '{"days":584}' in text


def test_one_time_buyer_and_same_moment_invoices(spark):
    rows = [(1, "2024-01-01 10:00:00", "1.00", "X"), (2, "2024-01-01 10:00:00", "1.00", "X"),
            (2, "2024-01-01 10:00:00", "2.00", "X"), (2, "2024-01-03 12:30:00.5", "2.00", "X")]
    inv, b = invoices(spark, rows), buyers(spark, [1, 2])
    life = {r.customer_id: r.time_between_first_and_last_invoice for r in customers.customer_lifetime(inv, b).collect()}
    assert life[1] == dt.timedelta(0)
    gaps = sorted(r.time_diff_from_last_invoice for r in customers.purchase_gaps(inv, b).collect())
    assert gaps == [dt.timedelta(0), dt.timedelta(days=2, hours=2, minutes=30, microseconds=500000)]
    text = sorted(r.gap_json for r in customers.purchase_gap_text(inv, b).collect())
    assert text == ['{"days":2,"hours":2,"minutes":30,"seconds":0.5}', "{}"]


def test_title_keywords_two_definitions_of_a_word(spark):
    # Titles made up for the test: repeats, an apostrophe, a hyphen and an unsold track.
    names = {1: "Love Me/Love You", 2: "You're My Love", 3: "Love's Gone", 4: "Self-Love (Live)", 5: "Love"}
    track = table(spark, "track", [{"track_id": i, "name": n, "unit_price": money("0.99")} for i, n in names.items()])
    lines = table(spark, "invoice_line", [
        {"invoice_id": 1, "track_id": t, "unit_price": money("0.99"), "quantity": q}
        for t, q in [(1, 1), (1, 2), (2, 1), (3, 1), (4, 1)]])
    got = [tuple(r) for r in products.title_keyword_sales(track, lines, min_count=2).collect()]
    assert ("love", 4, 3, 5) in got
    assert all(r[0] == "love" or r[1] >= 2 for r in got)
    matches = {r.track_id for r in products.title_word_matches(track, min_count=2).collect()
               if r.words_in_tracks == "love"}
    assert matches == {1, 2, 4, 5}


def test_title_words_of_any_script_and_own_stop_list(spark):
    # Titles made up for the test; a capital I with a dot turns into two characters when lower-cased.
    names = {1: "İstanbul Love", 2: "I Love/i", 3: "Love's i'm", 4: "the Été 2", 5: None, 6: "I  (I)", 7: "Étéi"}
    track = table(spark, "track", [{"track_id": i, "name": n, "unit_price": money("0.99")} for i, n in names.items()])
    words = {r.words_in_tracks: r.words_counted for r in products.title_vocabulary_counts(track, min_count=1).collect()}
    assert words == {"istanbul": 1, "love": 2, "i": 4, "loves": 1, "im": 1, "t": 1, "ti": 1}
    pairs = {tuple(r) for r in products.title_word_matches(track, min_count=1).collect()}
    assert pairs == {("love", 1), ("love", 2), ("i", 2), ("i", 6)}
    own = {r.words_in_tracks for r in products.title_vocabulary_counts(track, min_count=1, stop_words=["", "i", "love"]).collect()}
    assert own == {"istanbul", "loves", "im", "the", "t", "2", "ti"}


def test_invoices_in_period_includes_last_day(spark):
    rows = [(1, "2023-01-01 00:00:00", "1.00", "X"), (1, "2023-12-31 23:59:59", "1.00", "X"),
            (1, "2024-01-01 00:00:00", "1.00", "X"), (1, "2022-12-31 23:59:59", "1.00", "X")]
    got = sales.invoices_in_period(invoices(spark, rows)).collect()
    assert sorted(r.invoice_id for r in got) == [1, 2]


def test_weekday_labels_are_padded(spark):
    rows = [(1, "2024-01-01", "1.00", "X"), (1, "2024-01-03", "1.00", "X"), (1, "2024-01-03", "1.00", "X")]
    got = {r.invoice_day: r.invoice_percentage for r in sales.weekday_invoice_share(invoices(spark, rows)).collect()}
    assert got == {"Monday   ": Decimal("33.33"), "Wednesday": Decimal("66.67")}


def test_cube_counts_customers_and_invoices_once(spark):
    i = invoices(spark, [(1, "2024-01-01", "1.00", None), (1, "2024-02-01", "1.00", None), (2, "2025-01-01", "1.00", "Peru")])
    lines = table(spark, "invoice_line", [{"invoice_id": n, "track_id": t, "unit_price": money("1.00"), "quantity": 2}
                                          for n, t in ((1, 1), (1, 1), (1, 2), (2, 1), (3, 9))])
    tracks = table(spark, "track", [{"track_id": t, "genre_id": t, "unit_price": money("1.00")} for t in (1, 2)])
    genres = table(spark, "genre", [{"genre_id": 1, "name": "Rock"}, {"genre_id": 2, "name": "Jazz"}])
    cube = sales.sales_cube(lines, i, tracks, genres)
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    assert found[None, None, None, True, True, True] == (5, 10, money("10.00"), 3, 2)
    assert found["2024", None, None, False, False, True] == (4, 8, money("8.00"), 2, 1)
    assert found[None, None, "Rock", True, True, False] == (3, 6, money("6.00"), 2, 1)
    assert found[None, None, None, True, True, False] == (1, 2, money("2.00"), 1, 1)
    assert cube.count() == len(found)
    # Lines are not copied for every subtotal and every distinct count.
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
