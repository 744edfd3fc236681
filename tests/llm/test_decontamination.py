"""Benchmark matches against counting the shared shingles of every pair."""

import random
import re

from tillroll.llm.decontamination import benchmark_matches, without_benchmark

DOCUMENTS, ITEMS = "doc_id long, text string, item_id int, hash string", "item_id long, text string, id int"


def shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute(documents, items):
    out = set()
    for i, text in items:
        size = min(5, len((text or "").split()))
        want = shingles(text, size) if size >= 3 else set()
        for d, held in documents:
            both = len(want & shingles(held, size))
            if want and 100 * both >= 80 * len(want):
                out.add((d, i, both, len(want)))
    return out


def tables(spark, documents, items):
    return (spark.createDataFrame([(d, t, 1, "x") for d, t in documents], DOCUMENTS),
            spark.createDataFrame([(i, t, 1) for i, t in items], ITEMS))


def test_equals_comparing_every_pair(spark):
    draw = random.Random(2)

    def words(n):
        return [draw.choice("abcdefghij") + draw.choice("klmnop") for _ in range(n)]

    items = [(i, " ".join(words(draw.randint(3, 60)))) for i in range(60)] + [(100, None), (101, "a b"), (102, "")]
    documents = [(0, None), (1, ""), (2, "one two"), (3, " ".join(words(40_000)))]
    for d in range(4, 160):
        inside = draw.choice(items[:60])[1].split()
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            inside[draw.randrange(len(inside))] = "changed"
        text = words(draw.randint(0, 300)) + [w.upper() + draw.choice(["", ",", " |", "***"]) for w in inside] + words(5)
        documents.append((d, " ".join(text)))
    documents += [documents[10], documents[11]]
    docs, its = tables(spark, documents, items + items[:3])
    want = brute(documents, items)
    assert 60 < len(want) < 156
    for more in ({}, {"most_broadcast": 0}):
        got = [tuple(r)[:4] for r in benchmark_matches(docs, its, **more).collect()]
        assert len(got) == len(want) and set(got) == want
    kept = without_benchmark(docs, its)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(d for d, _ in documents if d not in {w[0] for w in want})


def test_no_rows(spark):
    docs, its = tables(spark, [(1, "a b c d e f")], [(1, "a b c d e f")])
    assert benchmark_matches(docs.limit(0), its).collect() == [] == benchmark_matches(docs, its.limit(0)).collect()
    assert without_benchmark(docs, its.limit(0)).count() == 1


def test_short_items_and_scripts_without_blanks(spark):
    items = [(1, "Two plus two is?"), (2, "中国的首都是哪里？"), (3, "yes"), (4, "中国"), (5, "one two three"),
             (6, "เมืองหลวง")]
    documents = [(10, "They asked: two plus\ntwo is four."), (11, "问题中国的首都是哪里答案"), (12, "yes, two plus is two"),
                 (13, "中国的大城市是哪里"), (14, "ONE, two, three"), (15, "zone two three"),
                 (16, "ที่เมืองหลวงไทย")]
    docs, its = tables(spark, documents, items)
    for more in ({}, {"most_broadcast": 0}):
        got = benchmark_matches(docs, its, **more).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(10, 1), (11, 2), (14, 5), (16, 6)]
