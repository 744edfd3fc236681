"""Exact top-k inner products by the threshold algorithm.

Vectors are dealt into blocks.  A block keeps, for every dimension, its vectors
sorted by that component.  A query reads those lists from their best end, in
step; whatever it meets is scored in full.  What it has not met yet scores at most
the sum of the components last read, so it stops once that bound is below its
k-th best score.  The best of each block are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for a vector that is null or holds null, NaN or infinity."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class SortedLists:
    """One block: integer vectors as rows, and for every dimension the rows in rising order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")

    def best(self, query: np.ndarray, own: int, k: int, first: int = 16) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows but the one with id ``own``; ties to smaller ids."""
        n = len(self.ids)
        dims = np.flatnonzero(query)
        if not len(dims):  # every score is 0
            rows = np.flatnonzero(self.ids != own)[:k]
            return self.ids[rows], np.zeros(len(rows), np.int64)
        weights, falling = query[dims], query[dims] > 0
        seen = np.zeros(n, bool)
        seen[self.ids == own] = True
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step = 0, first
        while depth < n:
            upto = min(n, depth + step)
            met = np.concatenate([self.order[n - upto : n - depth, dims[falling]].ravel(),
                                  self.order[depth:upto, dims[~falling]].ravel()])
            new = np.zeros(n, bool)
            new[met] = True
            new = np.flatnonzero(new & ~seen)
            seen[new] = True
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            keep = np.lexsort((rows, -scores))[:k]  # rows are in the order of ids
            rows, scores = rows[keep], scores[keep]
            last = np.where(falling, self.order[n - upto, dims], self.order[upto - 1, dims])
            if len(rows) == k and scores[-1] > (self.vectors[last, dims] * weights).sum():
                break
            depth, step = upto, 2 * step
        return self.ids[rows], scores


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 256, block_rows: int = 8192,
                       query_rows: int = 4096) -> DataFrame:
    """For every query the ``k`` rows of ``vectors`` with the highest integer inner products.

    Both tables have an id and a vector; a query never finds the row with its own id.  Returns query_id,
    rank from 1, the found id and the score, ties to smaller ids, fewer rows where there are fewer
    candidates.  Vectors that are null or hold null, NaN or infinite components take no part, on either
    side.  Of repeated ids the smallest vector counts.  A shorter vector is as if padded with zeros.
    Other columns are ignored.

    Blocks of rows meet blocks of queries, each of a bounded size, so a task holds a few thousand
    vectors whatever the size of the tables.
    """

    def prepared(rows: DataFrame) -> DataFrame:
        some = rows.select(F.col(id_col).alias("id"), quantised(F.col(vector_col), scale).alias("v"))
        return some.where("id is not null and v is not null").groupBy("id").agg(F.min("v").alias("v"))

    n_rows, n_queries = (df.select(id_col).count() for df in (vectors, queries))
    blocks, parts = max(1, math.ceil(n_rows / block_rows)), max(1, math.ceil(n_queries / query_rows))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    left = prepared(vectors).select("id", "v", own(blocks).alias("block"), numbers(parts).alias("part"))
    right = prepared(queries).select("id", "v", own(parts).alias("part"), numbers(blocks).alias("block"))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"query_id": [], "id": [], "score": []}
        if len(rows) and len(asked):
            width = max(rows["v"].map(len).max(), asked["v"].map(len).max())

            def matrix(vs: pd.Series) -> np.ndarray:
                out = np.zeros((len(vs), width), np.int64)
                for i, v in enumerate(vs):
                    out[i, : len(v)] = v
                return out

            lists = SortedLists(rows["id"].to_numpy(), matrix(rows["v"]))
            for query_id, query in zip(asked["id"].to_numpy(), matrix(asked["v"])):
                ids, scores = lists.best(query, query_id, k)
                found["query_id"] += [query_id] * len(ids)
                found["id"] += ids.tolist()
                found["score"] += scores.tolist()
        return pd.DataFrame(found, dtype="int64")

    per_block = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInPandas(
        search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return per_block.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches among all embeddings for each one whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
