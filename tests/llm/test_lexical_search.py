"""Block-max search against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.test_terms import PATTERNS, plain_terms
from tillroll.llm import terms
from tillroll.llm.lexical_search import benchmark_neighbours, build_index, search


def plain_search(documents: list[tuple], queries: list[tuple], most: int = 20) -> set[tuple]:
    pattern = PATTERNS[1][1]
    words = [Counter(plain_terms(text, pattern)) for _, text in documents]
    sizes = [sum(w.values()) for w in words]
    there, total = sum(n > 0 for n in sizes), sum(sizes)
    lists = defaultdict(list)
    for i, w in enumerate(words):
        for term, times in w.items():
            lists[term].append((i, times))
    result = set()
    for query, text in set(queries):
        scores = Counter()
        for term in plain_terms(text, pattern):
            if term in lists:
                weight = math.floor(1000 * math.log((2 * there + 2) / (2 * len(lists[term]) + 1)))
                for i, times in lists[term]:
                    scores[i] += weight * (10**9 * times // (1000 * times + 12 * (75 + 25 * sizes[i] * there // total)))
        best = sorted((-score, documents[i][0]) for i, score in scores.items() if score > 0)[:most]
        result |= {(query, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)}
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus_matches_plain_scores(spark, data_dir, folder):
    documents, queries = (spark.read.parquet(str(data_dir / folder / f"{t}.parquet")) for t in ("documents", "benchmark"))
    found = {tuple(r) for r in benchmark_neighbours(spark, str(data_dir / folder)).collect()}
    assert found == plain_search(documents.select("doc_id", "text").collect(), queries.select("item_id", "text").collect())


def test_many_blocks_with_ties(spark):
    """Lists of thousands of short documents, most of them equal, so that blocks are skipped and ids decide."""
    choose = random.Random(5)
    documents = [(i, " ".join(choose.choices(["the", "of", "cat", "dog", f"w{i % 50}", "rare" if i % 997 == 0 else "a"], k=choose.randint(1, 9))))
                 for i in range(6000)]
    queries = [(1, "the cat"), (2, "rare the of a"), (3, "w7 w7 dog"), (4, "unseen"), (5, None), (6, "THE, the!"), (1, "the cat")]
    index = build_index(spark.createDataFrame(documents, "doc_id long, text string").repartition(3))
    found = search(index, spark.createDataFrame(queries, "item_id long, text string"), 5).collect()
    assert {tuple(r) for r in found} == plain_search(documents, queries, 5)


def test_queries_in_several_blocks(spark):
    documents, queries = [(i, f"a{i % 7} b{i % 3}") for i in range(50)], [(i, f"a{i} b1") for i in range(9)]
    index = build_index(spark.createDataFrame(documents, "doc_id long, text string"))
    found = search(index, spark.createDataFrame(queries, "item_id long, text string"), at_a_time=4).collect()
    assert {tuple(r) for r in found} == plain_search(documents, queries)


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "é é", "x"), (3, "é é", "x"), (None, "É é", "x")], "doc_id long, text string, term string")
    queries = spark.createDataFrame([("q", "é")], "item_id string, text string")
    assert [r["doc_id"] for r in search(build_index(documents), queries).orderBy("rank").collect()] == [3, 3, None]
    assert search(build_index(documents.limit(0)), queries).count() == 0
    assert search(build_index(documents), queries.limit(0)).count() == 0


def test_shards_hold_bounded_numbers_of_documents():
    assert (1 << 24) // 256 <= 1 << 16  # places in a shard take two bytes
    assert terms.SLICE == 8
