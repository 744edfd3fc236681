"""Distances between sources against sums worked out in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.llm.test_terms import PATTERNS, plain_terms
from tillroll.llm.source_audit import document_sources, source_divergence


def plain_divergence(rows: list[tuple], least: int, smoothing: int = 5, most: int = 50) -> set[tuple]:
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source, words = lang or "", source or "", plain_terms(text, PATTERNS[0][1])
        groups[lang].add(source)
        counts[lang, source].update(words)
        counts[lang, None].update(words)
        held[lang].update(set(words))
    result = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(source, lang=lang, kept=kept):
            total = sum(counts[lang, source][t] for t in kept) + smoothing * len(kept)
            return {t: 1 + 10**9 * (counts[lang, source][t] + smoothing) // total for t in kept}

        everywhere = shares(None)
        for source in sources:
            own = shares(source)
            found = {"pair": [(sum(abs(own[t] - p) for t, p in shares(o).items()), o) for o in sources - {source}],
                     "term": [(own[t] - everywhere[t], t) for t in kept if counts[lang, source][t] and own[t] > everywhere[t]]}
            for part, values in found.items():
                values.sort(key=lambda v: (-v[0], v[1].encode()))
                result |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(values, 1) if part == "pair" or rank <= most}
    return result


def rows_of(result) -> set[tuple]:
    rows = [tuple(r) for r in result.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus_matches_plain_sums(spark, data_dir, folder):
    documents = spark.read.parquet(str(data_dir / folder / "documents.parquet")).select("lang", "source", "text").collect()
    assert rows_of(document_sources(spark, str(data_dir / folder))) == plain_divergence(documents, 30)


def test_sources_beyond_one_block_and_odd_rows(spark):
    rows = [("en", f"s{i % 5}", "the Cat and the dog" + " cat" * i) for i in range(12)]
    rows += [("en", None, None), (None, "s1", "Word"), (None, "", "word word"), ("", None, ""), ("en", "s1", rows[1][2])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, term int, item string")
    assert rows_of(source_divergence(table, 2, block=2)) == plain_divergence(rows, 2)


def test_a_language_without_kept_terms_has_distances_of_zero(spark):
    table = spark.createDataFrame([("en", "a", "one"), ("en", "b", "two")], "lang string, source string, text string")
    assert rows_of(source_divergence(table)) == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert rows_of(source_divergence(table.limit(0))) == set()
