"""Near-duplicate groups against comparing every pair of documents."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.near_duplicates import _among, _described, _not_alone, near_duplicate_groups, range_digests
from tillroll.llm.signature_tree import SetJoin
from tillroll.operators.components import connected_components

SCHEMA = "doc_id long, text string, size int, root string"


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute(texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            a, b = sets[i], sets[j]
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def made_up(seed, originals=12, copies=14):
    """Texts of all lengths with copies altered in few or many words."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(originals):
        base = draw.choices(words, k=int(10 ** draw.uniform(0, 2.4)))
        for _ in range(copies):
            copy = list(base)
            for _ in range(draw.randint(0, 1 + len(base) // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(words).upper()
            texts.append(" ".join(copy[: len(copy) - draw.randint(0, len(copy) // 12)]))
    draw.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def run(spark, texts, **more):
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], SCHEMA).repartition(4)
    got = near_duplicate_groups(rows, **more).collect()
    assert len(got) == len(texts)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got}


@pytest.mark.parametrize("shingle,percent,block", [(3, 90, 10**6), (5, 80, 10**6), (3, 90, 1500)])
def test_equals_comparing_every_pair(spark, shingle, percent, block):
    texts = made_up(percent) + [(1, None), (2, ""), (4, " \n"), (5, "one"), (7, "ONE"), (8, "one two"), (10, "long " * 50_000)]
    want = brute(texts, shingle, percent)
    assert len({g for _, g in want.values()}) < len(want) - 50
    assert run(spark, texts, shingle=shingle, percent=percent, block_tokens=block) == want


def test_no_and_repeated_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = spark.createDataFrame([(5, "a b c", 1, ""), (5, "a b c", 1, ""), (3, "a b c", 1, "")], SCHEMA)
    assert [tuple(r) for r in near_duplicate_groups(rows).collect()] == [(5, 1, 3), (5, 1, 3), (3, 1, 3)]


@pytest.mark.parametrize("percent", [50, 80, 90, 99])
def test_linked_sets_share_a_digest(percent):
    draw = np.random.default_rng(percent)
    for n in [*range(1, 60), 200, 999, 5000]:
        tokens = np.unique(draw.integers(0, 2**64, n, np.uint64))
        drop = int(draw.integers(0, n * (100 - percent) // 100 + 1))
        add = max(0, (100 * (n - drop) // percent) - n)
        other = np.unique(np.concatenate([tokens[drop:], draw.integers(0, 2**64, add, np.uint64)]))
        if len(other) and 100 * (n - drop) >= percent * (n + add) and drop + add:
            assert np.intersect1d(range_digests(tokens, percent), range_digests(other, percent)).size


@pytest.mark.parametrize("percent", [80, 90])
def test_unrelated_sets_share_no_digest(percent):
    draw = np.random.default_rng(8)
    seen = set()
    for size in (5, 12, 20, 40, 80, 200):
        for _ in range(200):
            digests = set(range_digests(np.sort(draw.integers(0, 2**64, size, np.uint64)), percent).tolist())
            assert not digests & seen
            seen |= digests


def test_tree_finds_the_groups_of_every_pair():
    draw = np.random.default_rng(5)
    base = [np.unique(draw.integers(0, 400, int(draw.integers(5, 80)))) for _ in range(40)]
    sets = [np.unique(np.concatenate([b[draw.random(len(b)) > 0.08], draw.integers(0, 400, 2)])).astype(np.uint64)
            for b in base for _ in range(9)]
    texts = [(i, " ".join(map(str, s))) for i, s in enumerate(sets)]
    want = brute(texts, 1, 80)
    roots = SetJoin(sets, 80).roots()
    low = {r: min(i for i, x in enumerate(roots) if x == r) for r in set(roots.tolist())}
    assert [low[r] for r in roots.tolist()] == [want[i][1] for i in range(len(sets))]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3), (8, 9), (9, 8), (8, 9)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(20, 60))} | {8: 8, 9: 8}


def test_texts_that_quote_one_passage_are_no_candidates(spark):
    passage = " ".join(f"quoted{i}" for i in range(30))
    texts = [(i, passage + "".join(f" own{i}x{j}" for j in range(30))) for i in range(20)]  # made up for the test
    texts += [(100 + i, texts[0][1].replace("own0", "copied") + " end" * i) for i in range(2)]
    rows = spark.createDataFrame(texts, "id long, text string")
    sets = _described(rows, 5).select("digest", "id", "size")
    assert {r["id"] for r in _not_alone(rows, sets, 5, 80, 100).collect()} == {100, 101}


def test_bitmap_leaves_out_texts_but_no_wanted_one(spark):
    rows = spark.range(-500, 1500).withColumn("text", F.lit("x"))
    wanted = rows.where("id % 7 = 0").select("id")
    found = {r["id"] for r in _among(rows, wanted).collect()}
    assert found >= {i for i in range(-500, 1500) if i % 7 == 0} and len(found) < 300
