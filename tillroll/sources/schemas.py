"""Declared schemas of the six store tables, and of what people do on the store's site.

The schema is fixed and external: every job reads a table through these
declarations, so a file with a missing column or a column that will not cast
to its type fails the job instead of producing silently wrong figures.
"""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "buyer": T.StructType([
        T.StructField("customer_id", BIGINT),
        T.StructField("first_name", TEXT),
        T.StructField("last_name", TEXT),
        T.StructField("company", TEXT),
        T.StructField("city", TEXT),
        T.StructField("state", TEXT),
        T.StructField("country", TEXT),
        T.StructField("postal_code", TEXT),
        T.StructField("email", TEXT),
        T.StructField("support_rep_id", BIGINT),
    ]),
    "invoice": T.StructType([
        T.StructField("invoice_id", BIGINT),
        T.StructField("customer_id", BIGINT),
        T.StructField("invoice_date", TS),
        T.StructField("billing_city", TEXT),
        T.StructField("billing_country", TEXT),
        T.StructField("total", MONEY),
        T.StructField("recorded_at", TS),
    ]),
    "invoice_line": T.StructType([
        T.StructField("invoice_id", BIGINT),
        T.StructField("track_id", BIGINT),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", INT),
    ]),
    "track": T.StructType([
        T.StructField("track_id", BIGINT),
        T.StructField("name", TEXT),
        T.StructField("album_id", BIGINT),
        T.StructField("genre_id", BIGINT),
        T.StructField("composer", TEXT),
        T.StructField("milliseconds", BIGINT),
        T.StructField("bytes", BIGINT),
        T.StructField("unit_price", MONEY),
    ]),
    "album": T.StructType([
        T.StructField("album_id", BIGINT),
        T.StructField("title", TEXT),
        T.StructField("artist_name", TEXT),
    ]),
    "genre": T.StructType([
        T.StructField("genre_id", BIGINT),
        T.StructField("name", TEXT),
    ]),
}

TABLE_NAMES = tuple(TABLE_SCHEMAS)

SITE_SCHEMAS: dict[str, T.StructType] = {
    "events": T.StructType([
        T.StructField("event_id", BIGINT),
        T.StructField("ts", TS),
        T.StructField("user_id", BIGINT),
        T.StructField("event_type", TEXT),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", TEXT),
    ]),
    "signup": T.StructType([
        T.StructField("signup_id", BIGINT),
        T.StructField("signed_up_at", TS),
        T.StructField("first_name", TEXT),
        T.StructField("last_name", TEXT),
        T.StructField("email", TEXT),
        T.StructField("postal_code", TEXT),
    ]),
}

ALL_SCHEMAS = TABLE_SCHEMAS | SITE_SCHEMAS

# References between tables: (table, column, referenced table, referenced key).
REFERENCES = (
    ("invoice", "customer_id", "buyer", "customer_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
)
