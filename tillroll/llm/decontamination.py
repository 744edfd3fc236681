"""Find benchmark items that appear inside documents.

A document may be a thousand times longer than an item, so their similarity as
wholes says nothing; what counts is how much of the item the document contains.
Every item is represented by the smallest hashes of its shingles (its minima).  If a
document contains the required share of an item, too few shingles are missing to
hide all minima, provided that their number follows the item's size.

Items are partitioned by size: those with enough words by the number of minima they
need, and shorter ones by their number of words, each such item being one shingle.  A
document that holds a minimum is a candidate, unless it is too short to contain the item.
Candidates are verified by comparing the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import stored


#: Scripts that put no blanks between words: each of their letters counts as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits, so that layout and punctuation don't matter."""
    text = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(text.rlike(f"[{_UNSPACED}]"), F.regexp_replace(text, f"([{_UNSPACED}])", " $1 ")).otherwise(text)
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: Column, size: int, make: callable) -> Column:
    """``make`` of the words of every run of ``size`` neighbouring ones; none if there are fewer.

    ``words`` must be a plain column: an expression would be worked out again for every run.
    """
    last = F.size(words) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: make(
        *(F.element_at(words, i + j) for j in range(size))))).otherwise(F.array())


def _text_runs(words: Column, size: int) -> Column:
    return F.array_distinct(_runs(words, size, lambda *w: F.concat_ws(" ", *w)))


def _hashed(words: Column, size: int) -> Column:
    return _runs(words, size, lambda *w: F.xxhash64(*w))


def _small(table: DataFrame, most: int) -> DataFrame:
    """The stored table, marked for broadcast if it has ``most`` rows at most."""
    table = stored(table)
    return F.broadcast(table) if table.count() <= most else table


def benchmark_matches(documents: DataFrame, items: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", shortest: int = 3,
                      most_broadcast: int = 1_000_000) -> DataFrame:
    """(id, item, shared, of, containment) for every document that holds ``percent`` or more of an item's shingles.

    An item of fewer words than a shingle is one shingle of all its words.  With fewer than ``shortest``
    words, or fewer than ``shingle`` letters of a script without blanks, it matches nothing, as ordinary
    text holds such words by chance.  Null texts and ids match nothing.  Repeated documents and items are
    listed once.  Other columns are ignored.  The minima and the candidates are broadcast up to ``most_broadcast``
    rows each, and joined by a shuffle beyond.
    """
    words = F.col("words")
    wanted = items.select(F.col(item_col).alias("item"), plain_words(F.col(item_text_col)).alias("words"))
    enough = F.size("words") >= F.when(F.concat_ws("", "words").rlike(f"[{_UNSPACED}]"), shingle).otherwise(min(shortest, shingle))
    wanted = wanted.where(enough).withColumn("length", F.least(F.size("words"), F.lit(shingle))).transform(stored)
    lengths = sorted(r["length"] for r in wanted.select("length").distinct().collect())  # ``shingle`` of them at most

    def of_length(make: callable) -> Column:
        """What ``make`` gives for the length of the row's item."""
        return F.coalesce(*(F.when(F.col("length") == n, make(words, n)) for n in lengths or [shingle]))

    wanted = wanted.select("item", "length", of_length(_text_runs).alias("runs"), F.array_sort(F.array_distinct(of_length(_hashed))).alias("hashes")).distinct()
    # A document may lack up to (100 - percent) % of an item, so one more minimum than that can't all be missing.
    wanted = wanted.withColumn("minima", F.floor(F.size("runs") * (100 - percent) / 100).cast("int") + 1)
    # It needs as many words as the shingles that it can't lack.
    least = F.ceil(F.size("runs") * percent / 100) + F.col("length") - 1
    minima = wanted.select("item", "length", least.alias("least"), F.explode(F.slice("hashes", 1, F.col("minima"))).alias("hash")).distinct()
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held = texts.select("id", plain_words(F.col("text")).alias("words")).select(
        "id", F.size("words").alias("n"), F.explode(F.concat(*(_hashed(words, n) for n in lengths or [shingle]))).alias("hash"))
    candidates = held.join(_small(minima, most_broadcast), "hash").where("n >= least").select("id", "item", "length").distinct()
    found = texts.join(_small(candidates, most_broadcast), "id").select("id", "item", "length", plain_words(F.col("text")).alias("words"))
    found = found.select("id", "item", of_length(_text_runs).alias("held"))
    shared = F.size(F.array_intersect("held", "runs"))
    return found.join(wanted, "item").select("id", "item", shared.alias("shared"), F.size("runs").alias("of")).where(
        F.col("shared") * 100 >= F.col("of") * percent).distinct().select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "shared", "of", (F.col("shared") / F.col("of")).alias("containment"))


def without_benchmark(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", **more) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    return documents.join(benchmark_matches(documents, items, id_col=id_col, **more).select(id_col), id_col, "left_anti").select(
        *documents.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items inside the documents of the corpus."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
