"""People found among buyers and sign-up forms, against comparing every pair."""

from __future__ import annotations

import random

import pytest

from tillroll.operators.components import connected_components
from tillroll.plans.identity import near_pairs
from tillroll import jobs


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(text: str | None) -> str:
    return (text or "").strip(" ").lower()


def test_near_pairs_misses_none(spark):
    choose = random.Random(4)
    names = sorted({(g, "".join(choose.choices("abé ", k=choose.randint(1, 9)))) for g in "xy" for _ in range(120)})
    for most in (1, 2):
        found = {(r["place"], *sorted((r["left"], r["right"]))) for r in near_pairs(
            spark.createDataFrame(names, "place string, name string"), "place", "name", most).collect()}
        assert found == {(g, *sorted((a, b))) for g, a in names for h, b in names if g == h and a < b and edits(a, b) <= most}


def test_parts_of_names_are_not_sent_to_all_tasks(spark):
    names = spark.createDataFrame([("x", "anna berg"), ("x", "ana berg")], "place string, name string")
    assert "Broadcast" not in near_pairs(names, "place", "name", 2)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_people_match_comparing_every_pair(spark, data_dir, folder):
    root = str(data_dir / folder)
    buyers = spark.read.parquet(f"{root}/buyer.parquet").select("customer_id", "first_name", "last_name", "email", "postal_code").collect()
    forms = spark.read.parquet(f"{root}/signup.parquet").select("signed_up_at", "first_name", "last_name", "email", "postal_code").collect()
    rows = [*buyers, *forms]
    leader = list(range(len(rows)))

    def find(i: int) -> int:
        while leader[i] != i:
            i = leader[i]
        return i

    by_email, by_place = {}, {}
    for i, r in enumerate(rows):
        if plain(r["email"]):
            leader[find(i)] = find(by_email.setdefault(plain(r["email"]), i))
        name = plain(f"{r['first_name'] or ''} {r['last_name'] or ''}")
        if plain(r["postal_code"]) and name:
            by_place.setdefault(plain(r["postal_code"]), []).append((i, name))
    for there in by_place.values():
        for n, (i, a) in enumerate(there):
            for j, b in there[:n]:
                if abs(len(a) - len(b)) <= 2 and find(i) != find(j) and edits(a, b) <= 2:
                    leader[find(i)] = find(j)
    people = {}
    for i in range(len(rows)):
        people.setdefault(find(i), []).append(i)
    expected = []
    for held in people.values():
        own, signups = [i for i in held if i < len(buyers)], [forms[i - len(buyers)]["signed_up_at"] for i in held if i >= len(buyers)]
        expected += [(buyers[i]["customer_id"], min(buyers[j]["customer_id"] for j in own), len(own), len(signups), min(signups, default=None)) for i in own]
    assert sorted(map(tuple, jobs.buyer_identity_match(spark, root).collect())) == sorted(expected)


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 160)}
