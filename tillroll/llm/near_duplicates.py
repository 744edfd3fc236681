"""Groups of near-duplicate documents: an exact Jaccard join of word shingles.

Two documents are linked if their sets of shingles have enough in common; a
group is everything reached by links.  No link between different texts is lost:

1. Most documents are like no other.  A fixed part of all shingles is counted over the
   corpus; a document with more shingles of its own there than a link allows is out.
   The rest is judged again by all shingles, which parts copies from quotes of one passage.
2. Sets that may match differ in few shingles.  Their hashes are cut into more
   ranges than there can be differences, so one range at least is the same in both
   (pigeonhole), and its digest brings the two together.
3. Documents that share digests, directly or through others, form a neighbourhood.
   Each is searched by signature trees (``signature_tree``), which verify every
   link exactly unless the two sides are joined already.
4. A neighbourhood too large for one task is cut into blocks.  Blocks first meet
   typical documents of the other blocks, which joins nearly all copies of one
   original; only what is still apart is then compared with every block.

Exact copies count once from the start, so a text that makes up a third of the
corpus is one set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.signature_tree import SetJoin
from tillroll.llm.words import mixed, shingle_hashes, text_buffer, word_hashes
from tillroll.operators.components import connected_components
from tillroll.session import stored

#: Sizes of sets from one class to the next grow by half.
_CLASSES = [1]
while _CLASSES[-1] < 2**40:
    _CLASSES.append(max(_CLASSES[-1] + 1, _CLASSES[-1] * 3 // 2))
_CLASS_BEGIN = np.array(_CLASSES)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles."""
    words, begins = word_hashes(*text_buffer(column))
    for a, b in zip(begins[:-1], begins[1:]):
        yield np.unique(shingle_hashes(words[a:b], size))


def range_digests(tokens: np.ndarray, percent: int, ways: int = 32) -> np.ndarray:
    """Digests of which two sets that are linked but not equal share one at least.

    The hashes are cut into more ranges than two linked sets can differ in tokens.  A set that has tokens in more
    ranges than that agrees with any set linked to it in one of them, whose digest both have.  A set with too many
    empty ranges is cut in another way as well, until one way fits: a set linked to it either fits an earlier way,
    which both have digests of, or goes on to the same one.
    """
    n, out = len(tokens), []
    if not n:
        return tokens
    first, last = np.searchsorted(_CLASS_BEGIN, [n, 100 * n // percent], "right") - 1
    for level in range(first, last + 1):
        # Sets of this class or the one below differ in so many tokens at most.
        differences = 2 * int(_CLASS_BEGIN[level + 1] - 1) * (100 - percent) // (100 + percent)
        if not differences:
            continue
        ranges = differences + 2 + differences // 8
        edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64(2**64 // ranges)
        dealt = tokens
        for way in range(ways):
            begin = np.concatenate([[0], np.searchsorted(dealt, edges)])
            filled = np.flatnonzero(np.diff(begin, append=n))
            sums = np.add.reduceat(dealt, begin[filled])
            out.append(mixed(sums + mixed(filled.astype(np.uint64) + np.uint64((level << 32) + (way << 48)))))
            if len(filled) > differences:
                break
            dealt = np.sort(mixed(dealt + np.uint64(1)))
        else:
            # No way fits, which chance alone hardly brings about: such sets all meet.
            out.append(mixed(np.array([level], np.uint64)))
    return np.concatenate(out) if out else tokens[:0]


def _digest(tokens: np.ndarray) -> int:
    return int(mixed(np.array([tokens.sum(dtype=np.uint64) + np.uint64(len(tokens))], np.uint64)).view(np.int64)[0])


def _per_text(texts: DataFrame, shingle: int, describe: Callable[[np.ndarray], np.ndarray], name: str) -> DataFrame:
    """(digest, ``name``): for each set of shingles the numbers that ``describe`` makes of it; a batch's copies count once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for at in range(0, len(batch), 500):  # a batch's hashes take several times the room of its texts
                digests, found = [], [np.empty(0, np.uint64)]
                for tokens in shingle_sets(batch.slice(at, 500).column(0), shingle):
                    digest = _digest(tokens)
                    if len(tokens) and digest not in seen:
                        seen.add(digest)
                        digests.append(digest)
                        # A slice is copied, or it would keep all hashes of the text.
                        found.append(describe(tokens).copy())
                begins = np.cumsum([0, *map(len, found[1:])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))],
                    ["digest", name])

    return texts.select("text").mapInArrow(cut, f"digest long, {name} array<long>")


def _described(texts: DataFrame, shingle: int) -> DataFrame:
    """Per document: id, size and digest of its set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows = [(len(tokens), _digest(tokens)) for tokens in shingle_sets(part.column(1), shingle)]
                sizes, digests = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64())], ["id", "size", "digest"])

    return texts.select("id", "text").mapInArrow(describe, "id long, size long, digest long")


def _among(texts: DataFrame, wanted: DataFrame, places: int = 2**25) -> DataFrame:
    """The rows of ``texts`` whose id is in ``wanted``, and a few others.

    The ids are marked in a bitmap of fixed size, so texts that nobody needs are left out where they are read.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(places))
    marks = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    return texts.join(F.broadcast(marks), (F.bitmap_bucket_number(place) == F.col("bucket")) & marked, "left_semi")


def _not_alone(texts: DataFrame, sets: DataFrame, shingle: int, percent: int, share: int) -> DataFrame:
    """The rows of ``sets`` (digest, id, size) that may be linked to another set, by ``share`` percent of all shingles."""
    upto = np.uint64(2**64 * share // 100 - 1)
    tokens = _per_text(texts, shingle, lambda t: t[: np.searchsorted(t, upto, "right")], "counted").select(
        "digest", F.explode("counted").alias("token")).groupBy("token").agg(F.min("digest").alias("digest"), F.max("digest").alias("last"))
    own = tokens.where("digest = last").groupBy("digest").agg(F.count(F.lit(1)).alias("own"))
    return sets.join(own, "digest", "left").where(
        F.coalesce("own", F.lit(0)) * 100 <= F.col("size") * (100 - percent)).drop("own")


def _neighbourhoods(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(node, root): digests of sets that share a range digest, directly or through others."""
    keyed = _per_text(texts, shingle, lambda t: range_digests(t, percent), "keys").select("digest", F.explode("keys").alias("key"))
    lead = F.min("digest").over(Window.partitionBy("key"))
    return connected_components(keyed.select(F.col("digest").alias("a"), lead.alias("b")).where("a <> b").distinct())


def _sets(texts: DataFrame, members: DataFrame, shingle: int) -> DataFrame:
    """(root, block, digest, tokens): the shingle sets of the documents that ``members`` (id, digest, root, block) names."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):  # lists of a few thousand hashes: small batches for the way back
                part = batch.slice(at, 500)
                sets = list(shingle_sets(part.column("text"), shingle))
                begins = np.cumsum([0, *map(len, sets)])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("root", "block", "digest")),
                     pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))],
                    ["root", "block", "digest", "tokens"])

    return texts.join(members, "id").select("text", "root", "block", "digest").mapInArrow(
        cut, "root long, block int, digest long, tokens array<long>")


def _tokens(frame: pd.DataFrame) -> list[np.ndarray]:
    return [np.asarray(t, np.int64).view(np.uint64) for t in frame["tokens"]]


def _links_within(sets: DataFrame, percent: int, typical: int = 8) -> DataFrame:
    """(a, b, typical) for each set of a block: the set it is joined to, and whether it should meet other blocks."""

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("digest").reset_index(drop=True)
        found = SetJoin(_tokens(frame), percent)
        typically = np.zeros(len(frame), bool)
        typically[found.typical(typical)] = True
        return pd.DataFrame({"root": frame["root"], "block": frame["block"], "a": frame["digest"],
                             "b": frame["digest"].to_numpy()[found.roots()], "typical": typically})

    return sets.groupBy("root", "block").applyInPandas(join, "root long, block int, a long, b long, typical boolean")


def _links_across(sets: DataFrame, visitors: DataFrame, blocks: DataFrame, percent: int, visitors_at_once: int) -> DataFrame:
    """(a, b) of links between ``visitors`` (root, digest) and the sets of all other blocks of their neighbourhood."""
    lots = visitors.groupBy("root").agg(F.ceil(F.count("*") / visitors_at_once).cast("int").alias("lots"))
    guests = sets.join(visitors, ["root", "digest"]).join(lots, "root").join(blocks, "root").select(
        "root", F.col("block").alias("home"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod("digest", F.col("lots")).cast("int").alias("lot"), "digest", "tokens").where("block <> home")
    hosts = sets.join(lots, "root").withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))

    def join(here: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        digests = np.concatenate([here["digest"], guests["digest"]]).astype(np.int64)
        roots = SetJoin(_tokens(here) + _tokens(guests), percent, np.arange(len(digests)) < len(here)).roots()
        apart = roots != np.arange(len(digests))
        return pd.DataFrame({"a": digests[apart], "b": digests[roots[apart]]})

    key = ["root", "block", "lot"]
    guests = guests.toDF(*guests.columns)  # both sides come from one table; this gives the columns names of their own
    return hosts.groupBy(*key).cogroup(guests.groupBy(*key)).applyInPandas(join, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text", block_tokens: int = 2_000_000, visitors_at_once: int = 1000) -> DataFrame:
    """One row per document: its id, the number of its distinct shingles, and its group.

    Words are runs without blanks, A-Z lower-cased; a text with fewer than ``shingle`` words is one
    shingle.  Documents are linked if 100 * intersection >= ``percent`` * union.  ``component_id`` is
    the smallest id reached by links, the own one included.  Null and blank texts have no shingles and no
    links.  Repeated rows stay repeated, in one group.  Ids must be whole numbers; other columns are
    ignored.  A task joins sets of about ``block_tokens`` shingles in all.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = _described(texts, shingle).transform(stored)
    distinct = described.where("size > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("size").alias("size"))
    # A part of the shingles is enough to tell that most documents have no copy.  All shingles of the others tell
    # documents that only quote the same passages from copies.
    likely = _not_alone(texts, distinct, shingle, percent, min(99, 160 * (100 - percent) // 100)).transform(stored)
    likely = _not_alone(_among(texts, likely), likely, shingle, percent, 100).transform(stored)
    near = _neighbourhoods(_among(texts, likely), shingle, percent).withColumnRenamed("node", "digest")
    members = likely.join(near, "digest").transform(stored)
    blocks = members.groupBy("root").agg(F.ceil(F.sum("size") / block_tokens).cast("int").alias("blocks")).transform(stored)
    members = members.join(blocks, "root").select("root", "digest", "id", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int").alias("block"))
    sets = _sets(_among(texts, members), members, shingle)
    large = blocks.where("blocks > 1")
    if large.isEmpty():
        links = _links_within(sets, percent).select("a", "b")
    else:
        sets = sets.transform(stored)
        within = _links_within(sets, percent).transform(stored)
        visitors = within.where("typical").join(large, "root").select("root", F.col("a").alias("digest"))
        links = within.select("a", "b").unionAll(
            _links_across(sets, visitors, large, percent, visitors_at_once)).transform(stored)
        # What is still apart from the largest group of its neighbourhood meets every other block.
        joined = connected_components(links).withColumnRenamed("node", "a").withColumnRenamed("root", "group")
        grouped = within.join(large, "root").join(joined, "a", "left").select(
            "root", "a", F.coalesce("group", "a").alias("group")).transform(stored)
        counts = grouped.groupBy("root", "group").count()
        main = counts.groupBy("root").agg(F.max_by("group", F.struct("count", "group")).alias("main"))
        apart = grouped.join(main, "root").where("group <> main").select("root", F.col("a").alias("digest"))
        links = links.unionAll(_links_across(sets, apart, large, percent, visitors_at_once))
    joined = connected_components(links).select(F.col("node").alias("digest"), F.col("root").alias("joined"))
    groups = distinct.join(joined, "digest", "left").select(
        "digest", "id", F.coalesce("joined", "digest").alias("joined"))
    least = groups.groupBy("joined").agg(F.min("id").alias("component_id"))
    known = groups.join(least, "joined").select("digest", "component_id")
    return described.select("id", "size", "digest").join(known, "digest", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-identical documents of the corpus: 3-word shingles, nine tenths in common."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, percent=90)
