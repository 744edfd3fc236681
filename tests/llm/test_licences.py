"""Licence findings on made-up texts with wordings in other surroundings."""

import random

import pytest

from tillroll.llm.licences import WORDINGS, find_licences, train_licences

SCHEMA = "doc_id long, text string, words string, family int"


def prose(draw, n):
    return " ".join("".join(draw.choices("abcdeiou", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(1)
    rows = [(i, "\n".join(prose(draw, draw.randint(1, 90)) for _ in range(5)), "", 0) for i in range(150)]
    return train_licences(spark.createDataFrame([*rows, (900, None, "", 0), (901, "", "", 0)], SCHEMA))


def found(spark, texts, model):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    return sorted((r["doc_id"], r["paragraph"], r["licence"]) for r in find_licences(rows, model).collect())


def test_notices_among_prose(spark, model):
    draw = random.Random(2)
    texts = [f"{prose(draw, 30)}\n{notice}\n{prose(draw, 200)}" for notice in (
        "RELEASED under the MIT license", "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0.", "* Licensed under the Apache License,  Version 2.0. *",
        "Licensed under the Great Imaginary Licence of things, see the file for its terms")]
    got = found(spark, texts, model)
    assert got[:4] == [(0, 1, "MIT"), (1, 1, "GPL-3.0"), (2, 1, "CC-BY-NC-4.0"), (3, 1, "Apache-2.0")]
    assert all(licence == "unknown" for _, _, licence in got[4:])


def test_ordinary_odd_and_long_texts(spark, model):
    draw = random.Random(3)
    texts = [None, "", "\n\n", ".", *(prose(draw, 50) for _ in range(100)),
             prose(draw, 20_000) + " Released under the MIT License. " + prose(draw, 5000)]
    assert found(spark, texts, model) == [(104, 0, "MIT")]
    assert found(spark, [], model) == []


def test_notices_anywhere_in_a_long_paragraph(spark, model):
    draw = random.Random(4)
    notices = {"MIT": WORDINGS["MIT"][1], "BSD-2-Clause": WORDINGS["BSD-2-Clause"][1], "BSD-3-Clause": WORDINGS["BSD-3-Clause"][1]}
    texts = [(licence, f"{prose(draw, 60 + offset)} {notice} {prose(draw, 60)}")
             for licence, notice in notices.items() for offset in range(20)]
    assert found(spark, [t for _, t in texts], model) == [(i, 0, licence) for i, (licence, _) in enumerate(texts)]


def test_neighbouring_licences_are_told_apart(spark, model):
    draw = random.Random(5)
    texts = [(licence, notice) for licence, notices in WORDINGS.items() for notice in notices]
    gpl, commons = WORDINGS["GPL-3.0"][1], WORDINGS["CC-BY-4.0"][1]
    texts += [("unknown", gpl.replace("version 3", "version 1")), ("unknown", commons.replace("4.0", "3.0")),
              ("GPL-2.0", gpl.replace("terms of the", "terms of version 2 of the").replace(", either version 3 of the License, or any later version", ""))]
    texts += [(licence, f"{prose(draw, 50 + n)} {WORDINGS[licence][1]} {prose(draw, 50)}")
              for licence in ("GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0", "CC-BY-NC-ND-4.0") for n in range(14)]
    assert found(spark, [t for _, t in texts], model) == [(i, 0, licence) for i, (licence, _) in enumerate(texts)]


def test_lines_around_complete_the_name(spark, model):
    text = WORDINGS["LGPL-3.0"][1].replace("modify it", "modify\nit").replace("published by the", "published by\nthe")
    got = found(spark, [text], model)
    # The version is in the next line; lines without the name may be too plain to be noticed, but are never another licence.
    assert (0, 1, "LGPL-3.0") in got and {licence for _, _, licence in got} == {"LGPL-3.0"}


def test_without_documents_to_learn_from(spark):
    model = train_licences(spark.createDataFrame([], SCHEMA))
    assert (0, 0, "MIT") in found(spark, ["Released under the MIT License."], model)


def test_short_names_in_tags(spark, model):
    tags = ["MIT", "Apache-2.0", "GPL-3.0-or-later", "GPL-2.0", "BSD-2-Clause", "ISC", "CC-BY-SA-4.0", "MIT-0", "Apache-1.1"]
    got = found(spark, [f"#!/bin/sh\n# SPDX-License-Identifier: {tag}\nmake all" for tag in tags], model)
    want = ["MIT", "Apache-2.0", "GPL-3.0", "GPL-2.0", "BSD-2-Clause", "ISC", "CC-BY-SA-4.0", "unknown", "unknown"]
    assert got == [(i, 1, licence) for i, licence in enumerate(want)]


def test_bsd_licences_are_told_by_their_conditions(spark, model):
    begin, third = WORDINGS["BSD-2-Clause"][1], WORDINGS["BSD-3-Clause"][1]
    rest = "\n\nTHIS SOFTWARE IS PROVIDED AS IS"
    wrapped = begin.replace("without modification", "without\nmodification") + "\n\n1. Keep this.\n\n2. Show this.\n\n"
    got = found(spark, [begin + rest, begin + "\n\n" + third + rest, f"{begin} {third}", wrapped + "3. " + third, wrapped], model)
    by_text = [{licence for i, _, licence in got if i == n and licence != "unknown"} for n in range(5)]
    assert by_text == [{"BSD-2-Clause"}, {"BSD-3-Clause"}, {"BSD-3-Clause"}, {"BSD-3-Clause"}, {"BSD-2-Clause"}]


def test_repeated_rows_and_ids(spark, model):
    rows = [(1, "Released under the MIT License.", "", 0)] * 2 + [(1, "Released under the ISC License.", "", 0), (None, "Released under the Unlicense.", "", 0)]
    got = find_licences(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert sorted((str(r["doc_id"]), r["licence"]) for r in got) == [("1", "ISC"), ("1", "MIT"), ("None", "Unlicense")]


def test_held_out_notices_in_other_words(spark, model):
    """Notices as projects write them, none of them a wording that the model learnt."""
    texts = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "This library is released under the Apache License, Version 2.0.": "Apache-2.0",
        "The code is licensed under the GNU General Public License, version 3 or later.": "GPL-3.0",
        "All pictures are licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This package is distributed under the BSD 3-Clause License.": "BSD-3-Clause",
        "This file is subject to the terms of the Mozilla Public License, version 2.0.": "MPL-2.0"}
    right = {i: licence for i, _, licence in found(spark, list(texts), model)}
    wrong = [t for i, (t, licence) in enumerate(texts.items()) if right.get(i, "unknown") not in (licence, "unknown")]
    assert not wrong and sum(right.get(i) == licence for i, licence in enumerate(texts.values())) >= 4
