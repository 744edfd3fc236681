"""Ranked full-text search over an inverted index in blocks, by Block-Max MaxScore.

The index is a table.  Documents are dealt into shards of bounded size; each shard has one
row for each of its terms, with the documents that hold it in packed blocks and the
highest impact in every block.  An impact is what one occurrence of the term in a query
would add to the document's score, but for the term's weight.

A search needs only the rows of the terms asked for.  In each shard the lists whose highest
scores together can't reach the current k-th best are non-essential: they bring no
candidates of their own.  They are asked about the candidates of the other lists, and a
block is unpacked only if its maximum could still lift one of them into the result.  The
best of all shards are merged at the end.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.llm.terms import LETTERS_AND_DIGITS, find_terms, sort_terms, term_texts, text_chunks
from tillroll.session import checkpoint_root, stored

#: Documents in a block, and the bytes that each takes: two for its place in the shard, three for the impact.
BLOCK, PACKED = 64, 5


class Index(NamedTuple):
    """The table of shards and terms, the number of documents with terms, and of all their terms."""

    lists: DataFrame
    documents: int
    terms: int


def _packed(rows: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    out = np.empty((len(rows), PACKED), np.uint8)
    out[:, :2] = rows.astype("<u2").view(np.uint8).reshape(-1, 2)
    out[:, 2:] = impacts.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    return out


def _unpacked(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = data.astype(np.int64)
    return data[:, 0] | data[:, 1] << 8, data[:, 2] | data[:, 3] << 8 | data[:, 4] << 16


def _listed(ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _shard(table: pa.Table, shard: int, documents: int, terms: int) -> pa.RecordBatch:
    """The rows of one shard.  Documents are numbered by rising id, so that of equal scores the first comes first."""
    table = table.take(pc.sort_indices(table, [("id", "ascending")], null_placement="at_end")).combine_chunks()
    found = find_terms(table["text"].combine_chunks(), LETTERS_AND_DIGITS)
    order, fresh = sort_terms(found)
    row = found.row[order]
    changes = fresh.copy()
    changes[1:] |= row[1:] != row[:-1]
    posting = np.flatnonzero(changes)  # one for each term and document
    times, row, first = np.diff(posting, append=len(row)), row[posting], np.flatnonzero(fresh[posting])
    length = np.bincount(found.row, minlength=len(table))
    slowed = 75 + 25 * length * documents // max(terms, 1)
    impact = 10**9 * times // (1000 * times + 12 * slowed[row])
    each = np.diff(first, append=len(posting))
    place = np.arange(len(posting)) - np.repeat(first, each)
    block = np.flatnonzero(place % BLOCK == 0)
    last = np.append(block[1:], len(posting)) - 1 if len(block) else block
    ends = np.append(np.searchsorted(block, first), len(block))
    top = np.maximum.reduceat(impact, block) if len(block) else impact
    offsets = pa.array(np.append(block, len(posting)) * PACKED, pa.int32())
    packed = pa.BinaryArray.from_buffers(pa.binary(), len(block), [None, offsets.buffers()[1], pa.py_buffer(_packed(row, impact).tobytes())])
    ids = table["id"].combine_chunks()
    # The last row has no term; it keeps the documents' ids.
    one = len(first) + 1
    grown = np.append(ends, len(block))
    return pa.record_batch({
        "shard": pa.array(np.full(one, shard)), "term": pa.concat_arrays([term_texts(found, order[posting[first]]), pa.nulls(1, pa.string())]),
        "documents": pa.array(np.append(each, 0)), "last": _listed(grown, pa.array(row[last], pa.int32())), "top": _listed(grown, pa.array(top, pa.int32())),
        "blocks": _listed(grown, packed), "ids": _listed(np.append(np.zeros(one, np.int64), len(ids)), ids)})


def build_index(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """Index all terms of all texts, as a table in the shared checkpoint folder.

    Null and empty texts hold no terms.  Repeated rows are documents of their own; other columns are ignored.
    """

    @F.arrow_udf("long")
    def length(column: pa.Array) -> pa.Array:
        parts = text_chunks([pa.record_batch({"text": column})])
        return pa.array(np.concatenate([np.bincount(find_terms(p["text"].combine_chunks(), LETTERS_AND_DIGITS).row, minlength=len(p)) for p in parts]))

    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    held, terms = texts.select(length("text").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, table in enumerate(text_chunks(batches)):
            yield _shard(table, (TaskContext.get().partitionId() << 32) + number, held, terms)

    id_type = documents.schema[id_col].dataType.simpleString()
    folder = f"{checkpoint_root(spark)}/text-index-{uuid.uuid4().hex[:12]}"
    texts.mapInArrow(index, "shard long, term string, documents long, last array<int>, top array<int>, blocks array<binary>, "
                     f"ids array<{id_type}>").write.parquet(folder)
    return Index(spark.read.parquet(folder), held, terms)


class _Lists:
    """The lists of one shard for the terms asked for."""

    def __init__(self, table: pa.Table) -> None:
        self.number = {term: i for i, term in enumerate(table["term"].to_pylist())}
        self.ids = table["ids"].combine_chunks().flatten()
        last, blocks = table["last"].combine_chunks(), table["blocks"].combine_chunks().flatten()
        self.first = np.concatenate([[0], np.cumsum(pc.list_value_length(last).to_numpy())])
        self.last = last.flatten().to_numpy()
        self.top = table["top"].combine_chunks().flatten().to_numpy().astype(np.int64)
        self.at = np.concatenate([[0], np.cumsum(pc.binary_length(blocks).to_numpy())]) // PACKED
        _, offsets, data = blocks.buffers() if len(blocks) else (None, None, None)
        begin = np.frombuffer(offsets, np.int32)[blocks.offset] if offsets else 0
        self.data = np.frombuffer(data or b"", np.uint8)[begin : begin + self.at[-1] * PACKED].reshape(-1, PACKED)

    def _blocks(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = self.at[which + 1] - self.at[which]
        return _unpacked(self.data[np.repeat(self.at[which] - np.cumsum(size) + size, size) + np.arange(size.sum())])

    def best(self, asked: list[tuple[str, int]], most: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of the ``most`` best for the terms and weights asked for, equal scores by document."""
        lists = [(w * int(self.top[self.first[i] : self.first[i + 1]].max()), w, i) for t, w in asked if w and (i := self.number.get(t)) is not None]
        lists.sort()
        reach = np.cumsum([0] + [bound for bound, _, _ in lists])  # what the first lists can add up to
        rows, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 0
        begin, size = 0, 4 * BLOCK
        while begin < len(self.ids):
            end = min(begin + size, len(self.ids))
            # These lists alone can't lift a document above the k-th best so far.
            others = int(np.searchsorted(reach, least, "right")) - 1
            if others == len(lists):
                break
            total = np.zeros(end - begin, np.int64)
            for _, weight, i in lists[others:]:
                a, b = np.searchsorted(self.last[self.first[i] : self.first[i + 1]], [begin, end]) + self.first[i]
                b = min(b + 1, self.first[i + 1])
                row, impact = _unpacked(self.data[self.at[a] : self.at[b]])
                here = (row >= begin) & (row < end)
                total[row[here] - begin] += weight * impact[here]
            chosen = np.flatnonzero(total)
            for k in range(others - 1, -1, -1):
                _, weight, i = lists[k]
                chosen = chosen[total[chosen] + reach[k + 1] > least]
                block = np.searchsorted(self.last[self.first[i] : self.first[i + 1]], chosen + begin) + self.first[i]
                there = block < self.first[i + 1]
                bound = np.zeros(len(chosen), np.int64)
                bound[there] = weight * self.top[block[there]]
                stays = total[chosen] + bound + reach[k] > least
                chosen, block = chosen[stays], block[stays & there]
                if len(block):
                    row, impact = self._blocks(np.unique(block))
                    here = (row >= begin) & (row < end)
                    gain = np.zeros(end - begin, np.int64)
                    gain[row[here] - begin] = weight * impact[here]
                    total[chosen] += gain[chosen]
            chosen = chosen[total[chosen] > least]
            rows, scores = np.concatenate([rows, chosen + begin]), np.concatenate([scores, total[chosen]])
            best = np.argsort(-scores, kind="stable")[:most]  # earlier documents stay first
            rows, scores = rows[best], scores[best]
            least = int(scores[-1]) if len(scores) == most else 0
            begin, size = end, 2 * size
        return rows, scores


def search(index: Index, queries: DataFrame, most: int = 20, query_col: str = "item_id", text_col: str = "text", id_col: str = "doc_id",
           at_a_time: int = 1_000_000) -> DataFrame:
    """(query, rank, id, score) of the ``most`` best documents for every query text; those without a common term are left out.

    A term that the query repeats counts each time.  A null query has no terms; repeated queries are answered once, and
    texts that share an id together, as one.  Queries are sent to all shards in blocks of about ``at_a_time`` terms.
    """

    @F.arrow_udf("array<string>")
    def words(column: pa.Array) -> pa.Array:
        found = find_terms(column, LETTERS_AND_DIGITS)
        ends = np.searchsorted(found.row, np.arange(len(column) + 1))
        return _listed(ends, term_texts(found, np.arange(len(found.row))))

    texts = queries.select(F.col(query_col).alias("query"), F.col(text_col).alias("text")).distinct()
    asked = texts.select("query", F.explode(words("text")).alias("term")).groupBy("query", "term").count().transform(stored)
    counts = index.lists.select("term", "documents").join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(
        F.sum("documents").alias("documents"))
    weight = F.floor(1000 * F.log((2 * F.lit(index.documents) + 2) / (2 * F.col("documents") + 1)))
    asked = asked.join(counts, "term").select("query", "term", (F.col("count") * weight).alias("weight")).transform(stored)
    blocks = 1 + asked.count() // at_a_time
    query_type, id_type = queries.schema[query_col].dataType, index.lists.schema["ids"].dataType.elementType
    schema = f"query {query_type.simpleString()}, id {id_type.simpleString()}, score long"
    found = None
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number)
        wanted: dict = {}
        for r in block.toLocalIterator():
            wanted.setdefault(r["query"], []).append((r["term"], r["weight"]))
        part = _search_shards(index, block, wanted, most, schema)
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def _search_shards(index: Index, asked: DataFrame, wanted: dict, most: int, schema: str) -> DataFrame:
    """The best documents of each shard for each query."""
    shared = index.lists.sparkSession.sparkContext.broadcast(wanted)

    def best(table: pa.Table) -> pa.Table:
        lists = _Lists(table.combine_chunks())
        queries, places, scores = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for query, terms in shared.value.items():
            row, score = lists.best(terms, most)
            queries += [query] * len(row)
            places.append(row)
            scores.append(score)
        names = ["query", "id", "score"]
        return pa.table([pa.array(queries, query_type), lists.ids.take(pa.array(np.concatenate(places))), np.concatenate(scores)], names)

    query_type = to_arrow_type(asked.schema["query"].dataType)
    terms = asked.select("term").distinct()
    lists = index.lists.join(terms, "term", "left_semi").unionByName(index.lists.where("term is null"))
    return lists.groupBy("shard").applyInArrow(best, schema)


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the corpus that are closest in words to each benchmark item."""
    index = build_index(spark.read.parquet(f"{folder}/documents.parquet"))
    return search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))
