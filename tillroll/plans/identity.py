"""Which buyers and sign-up forms are one person, despite typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components


def _plain(text: Column) -> Column:
    """Lower case without spaces at either end; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def near_pairs(names: DataFrame, group: str, name: str, max_edits: int) -> DataFrame:
    """(left, right) names of one group that are at most ``max_edits`` insertions, deletions or replacements apart.

    A name is cut into one part more than edits are allowed, so at least one part is found unchanged in the other
    name.  It is looked for only where the edits before and behind it can have moved it.  Only pairs that share such a
    part are compared.  ``names`` has distinct rows.
    """
    parts = max_edits + 1

    def begin(length: Column, part: Column) -> Column:
        return F.floor(length * part / parts).cast("int")

    numbered = names.select(group, F.col(name).alias("name"), F.length(name).alias("size"), F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part"))
    size, part = F.col("size"), F.col("part")
    ends = {"first": begin(size, part), "last": begin(size, part + 1)}
    cut = numbered.withColumns(ends).select(
        group, F.col("name").alias("left"), "size", "part", F.expr("substring(name, first + 1, last - first)").alias("text"))
    # Names of the same length or up to max_edits shorter are looked for.
    asked = numbered.withColumn("own", size).withColumn("size", F.explode(F.sequence(F.greatest(size - max_edits, F.lit(0)), size)))
    # One edit at most for each part before it, and for each part behind it.
    behind, longer = max_edits - part, F.col("own") - size
    least, most = F.greatest(-part, longer - behind), F.least(part, longer + behind)
    asked = asked.withColumns(ends).where(least <= most).withColumn("at", F.explode(F.sequence(F.col("first") + least, F.col("first") + most))).where(
        "at >= 0 and at + last - first <= own").select(
        group, F.col("name").alias("right"), "size", "part", F.expr("substring(name, at + 1, last - first)").alias("text")).distinct()
    # There are many more parts than names, which size estimates miss: neither side may be sent to all tasks.
    pairs = cut.join(asked.hint("merge"), [group, "size", "part", "text"]).where("left <> right").select(group, "left", "right").distinct()
    return pairs.where(F.levenshtein("left", "right", max_edits) >= 0)


def buyer_identity_match(buyer: DataFrame, signup: DataFrame, max_edits: int = 2) -> DataFrame:
    """For every buyer the person they are: lowest id, number of buyer rows and sign-up forms, and first sign-up.

    Two entries are linked by an equal email, or by an equal postal code and full names at most ``max_edits`` apart;
    links go on through others.  Entries with one email or name are linked to the first of them, not to each other.
    """
    full_name = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    details = [_plain(F.col("email")).alias("email"), _plain(F.col("postal_code")).alias("postal_code"), _plain(full_name).alias("name")]
    none = F.lit(None)
    # Even numbers are buyers, odd ones forms.
    entries = buyer.select((F.col("customer_id") * 2).alias("entry"), "customer_id", none.cast("timestamp_ntz").alias("signed_up_at"), *details).unionAll(
        signup.select((F.col("signup_id") * 2 + 1).alias("entry"), none.cast("long"), "signed_up_at", *details))
    emails = entries.where("email is not null")
    by_email = emails.join(emails.groupBy("email").agg(F.min("entry").alias("b")), "email").select(F.col("entry").alias("a"), "b")
    named = entries.where("postal_code is not null and name is not null")
    names = named.groupBy("postal_code", "name").agg(F.min("entry").alias("b"))
    by_name = named.join(names, ["postal_code", "name"]).select(F.col("entry").alias("a"), "b")
    similar = near_pairs(names.select("postal_code", "name"), "postal_code", "name", max_edits)
    similar = similar.join(names.withColumnsRenamed({"name": "left", "b": "a"}), ["postal_code", "left"]).join(
        names.withColumnRenamed("name", "right"), ["postal_code", "right"]).select("a", "b")
    joined = connected_components(by_email.unionAll(by_name).unionAll(similar))
    known = entries.join(joined, F.col("entry") == F.col("node"), "left").select("customer_id", "signed_up_at", F.coalesce("root", "entry").alias("person"))
    people = known.groupBy("person").agg(
        F.min("customer_id").alias("person_id"), F.count("customer_id").alias("buyer_entries"),
        F.count_if(F.col("customer_id").isNull()).alias("signup_entries"), F.min("signed_up_at").alias("joined_at"))
    return known.where("customer_id is not null").select("customer_id", "person").join(people, "person").drop("person")
