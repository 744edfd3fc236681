"""How far apart the sources of a corpus are in their choice of words, language by language.

Every task builds pointers to the starts of all words in its texts and sorts them.  Equal
words then form runs, whose lengths give the word's occurrences in each source, and whose
texts its document frequency.  Only these counts are shuffled.  A source's share of a word
is smoothed and kept as a whole number of billionths, so all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.terms import LETTERS, find_terms, sort_terms, term_texts, text_chunks
from tillroll.session import stored


def _counted(table: pa.Table) -> pa.RecordBatch:
    """(lang, source, term, occurrences, documents) of one table's rows, and a row without term for every group."""
    table = table.sort_by([("lang", "ascending"), ("source", "ascending")])
    names = table.select(["lang", "source"]).combine_chunks()
    keys = [names[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in names.column_names]
    new_group = np.ones(len(table), bool)
    new_group[1:] = (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])
    group = np.cumsum(new_group) - 1
    terms = find_terms(table["text"].combine_chunks(), LETTERS)
    order, fresh = sort_terms(terms)
    row = terms.row[order]
    # Texts lie in the order of their groups, and so do the pointers of a run.
    changes = np.ones(len(row), bool)
    changes[1:] = fresh[1:] | (group[row][1:] != group[row][:-1])
    texts = changes.copy()
    texts[1:] |= row[1:] != row[:-1]
    starts, groups = np.flatnonzero(changes), np.flatnonzero(new_group)
    of = np.concatenate([row[starts], groups])
    counts = np.concatenate([np.diff(starts, append=len(row)), np.zeros(len(groups), np.int64)])
    documents = np.concatenate([np.add.reduceat(texts, starts, dtype=np.int64) if len(starts) else starts, np.zeros(len(groups), np.int64)])
    term = pa.concat_arrays([term_texts(terms, order[starts]), pa.nulls(len(groups), pa.string())])
    return pa.record_batch({"lang": names["lang"].combine_chunks().take(pa.array(of)), "source": names["source"].combine_chunks().take(pa.array(of)),
                            "term": term, "occurrences": counts, "documents": documents})


def word_counts(documents: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, source, term, occurrences, documents) over all texts; a null ``term`` marks that the source occurs.

    Null languages, sources and texts count as empty strings.  The rows lie together by language and term.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_chunks(batches):
            yield _counted(table)

    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in columns.items()))
    counts = texts.mapInArrow(count, "lang string, source string, term string, occurrences long, documents long")
    # Tasks have added up their own texts, so each term travels once for a source and task.
    return counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


def _share(count: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """Smoothed share of a term in billionths, 1 at least.  Whole numbers beyond 64 bits keep it exact."""
    part = (count + smoothing).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.call_function("div", part, (total + terms * smoothing).cast("decimal(20,0)")) + 1


def _tile_distances(batches: Iterator[pa.RecordBatch], most_tiles: int = 100) -> Iterator[pa.RecordBatch]:
    """Sums of absolute differences between the sources from number ``i`` on and those from ``j`` on, over this task's terms."""
    sums: dict[tuple[str, int, int], np.ndarray] = {}

    def told() -> Iterator[pa.RecordBatch]:
        for (lang, i, j), total in sums.items():
            a, b = np.nonzero(np.add.outer(np.arange(total.shape[0]) + i, -np.arange(total.shape[1]) - j) < 0)
            yield pa.record_batch({"lang": pa.array([lang] * len(a), pa.string()), "a": a + i, "b": b + j, "value": total[a, b]})
        sums.clear()

    for batch in batches:
        places: dict[tuple[str, int, int], list[int]] = {}
        for at, key in enumerate(zip(*(batch[c].to_pylist() for c in ("lang", "i", "j")))):
            places.setdefault(key, []).append(at)
        for key, at in places.items():
            left, right = (batch[c].take(pa.array(at)).flatten().to_numpy().reshape(len(at), -1) for c in ("left", "right"))
            total = sums.setdefault(key, np.zeros((left.shape[1], right.shape[1]), np.int64))
            for one in range(left.shape[1]):
                total[one] += np.abs(left[:, one, None] - right).sum(axis=0)
            if len(sums) >= most_tiles:
                yield from told()
    yield from told()


def source_divergence(documents: DataFrame, least_documents: int = 30, smoothing: int = 5, most_terms: int = 50, block: int = 256,
                      **columns: str) -> DataFrame:
    """How far the word shares of each source lie from those of other sources, and from the language as a whole.

    Terms in at least ``least_documents`` documents of a language are kept for it.  Returns (lang, source, part,
    item, value, rank): in part ``pair`` the item is another source of the language and the value their summed
    distance; in part ``term`` it is one of the ``most_terms`` words that the source uses most beyond its language's
    share.  Ranks follow falling values, then items.  Repeated rows count each time; a source without any kept
    term still takes part.  Sources are compared in blocks of ``block``.  Null languages, sources and texts are empty strings; other columns are ignored.
    """
    same_term = Window.partitionBy("lang", "term")
    counts = word_counts(documents, **columns).withColumn("held", F.sum("documents").over(same_term))
    counts = counts.where(F.col("term").isNull() | (F.col("held") >= least_documents)).select(
        "lang", "source", "term", "occurrences", F.sum("occurrences").over(same_term).alias("in_lang")).transform(stored)
    kept = counts.where(F.col("term").isNotNull())
    terms = kept.groupBy("lang", "term").agg(F.first("in_lang").alias("in_lang"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = counts.groupBy("lang", "source").agg(F.sum("occurrences").alias("total")).join(langs, "lang", "left").select(
        "lang", "source", number.alias("number"), "total", F.coalesce("terms", F.lit(0)).alias("terms"), "lang_total").transform(stored)

    def share(count: str, total: str) -> Column:
        return _share(F.col(count), F.col(total), F.col("terms"), smoothing)

    marked = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (share("occurrences", "total") - share("in_lang", "lang_total")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marked = marked.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)

    # One row for each term with its share in all sources of the language, in the order of their numbers.
    every = terms.select("lang", "term").join(groups, "lang").join(kept.select("lang", "source", "term", "occurrences"), ["lang", "source", "term"], "left")
    every = every.withColumn("share", _share(F.coalesce("occurrences", F.lit(0)), F.col("total"), F.col("terms"), smoothing))
    shares = every.groupBy("lang", "term").agg(F.transform(F.array_sort(F.collect_list(F.struct("number", "share"))), lambda s: s["share"]).alias("shares"))
    firsts = F.explode(F.sequence(F.lit(0), F.size("shares") - 1, F.lit(block)))
    tiles = shares.withColumn("i", firsts).withColumn("j", firsts).where("i <= j")
    left, right = (F.slice("shares", F.col(c) + 1, F.lit(block)).alias(name) for c, name in (("i", "left"), ("j", "right")))
    distances = tiles.select("lang", "i", "j", left, right).mapInArrow(
        _tile_distances, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = groups.join(other, "lang").where("number <> other").select(
        "lang", "source", "item", F.least("number", "other").cast("long").alias("a"), F.greatest("number", "other").cast("long").alias("b"))
    pairs = pairs.join(distances, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    return marked.unionByName(pairs.withColumn("rank", F.row_number().over(order)))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of the corpus, and the words that mark each of them."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
