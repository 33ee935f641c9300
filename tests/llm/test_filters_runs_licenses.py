"""Filter audit, word runs and licence notices against plain readings of small made-up rows."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordergate.llm import filter_audit, licenses, periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_words long, failed string, runs string, hash int"


def made_up_texts():
    draw = random.Random(3)
    some = lambda n, size: " ".join(str(draw.randrange(size)) for _ in range(n))
    texts = [some(n, size) for n, size in [(150, 10_000), (150, 50), (20, 9), (99, 10_000), (100, 3), (260, 2)] for _ in range(4)]
    texts += [texts[0], texts[0], texts[5], texts[0] + " #", "ABC DEF " * 70, None, "", " \n\t", "x", "a b " * 3000, "é漢 🙂　y\x85z " * 8]
    return texts


@pytest.fixture(scope="module")
def rows():
    out = [(i * 7 % 41, t, ["en", "de", None][i % 3], None, -1, "own", "own", 5) for i, t in enumerate(made_up_texts())]
    return [*out, out[0], out[2], (None, out[0][1], None, None, None, None, None, None), (None, None, "en", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_audit_matches_running_every_order(spark, docs, rows):
    marks = [(r[0], i % 2, i % 3 == 0) for i, r in enumerate(rows) if i % 4 and r[0] is not None]
    labels = spark.createDataFrame([(d, q, int(t)) for d, q, t in marks] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    good, toxic = {d for d, q, _ in marks if q}, {d for d, _, t in marks if t}

    def fails(row):
        text, words = row[1] or "", WORD.findall(row[1] or "")
        smaller = any(o[0] is not None and row[0] is not None and o[0] < row[0] and (o[1] or "") == text for o in rows)
        return {x for x, bad in zip("ABCDE", (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                                              100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)), smaller)) if bad}

    failed = [(r[2] or "", r[0], fails(r)) for r in rows]
    want, removed_in_all = {}, collections.Counter()
    for order in itertools.permutations("ABCDE"):
        for part in {p for p, _, _ in failed}:
            left = [(d, f) for p, d, f in failed if p == part]
            everyone = left
            for step, x in enumerate(order, 1):
                out = [(d, f) for d, f in left if x in f]
                left = [(d, f) for d, f in left if x not in f]
                removed_in_all[part, x] += len(out)
                want[part, "".join(order), step] = (len(left), len(out), sum(x in f for _, f in everyone) - len(out), sum(f == {x} for _, f in everyone),
                                                    sum(d in good for d, _ in out), sum(d in toxic for d, _ in out))
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit(docs, labels).collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        assert tuple(r[c] for c in filter_audit.COUNTS) == want[key], key
        assert r["shapley"] == removed_in_all[key[0], key[1][key[2] - 1]]
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


def all_runs(words):
    """Every run, by comparing all words at all distances."""
    runs = []
    for q in range(1, len(words) // 2 + 1):
        for alike, group in itertools.groupby(range(len(words) - q), lambda i: words[i] == words[i + q]):
            at = list(group)
            length = len(at) + q
            if alike and length >= max(12, 2 * q) and not any(
                    all(words[i] == words[i + d] for i in range(at[0], at[0] + length - d)) for d in range(1, q)):
                runs.append((at[0], length, q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_of_small_alphabets():
    draw = random.Random(7)
    for _ in range(400):
        part = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(1, 30))]
        words = [draw.randrange(3) for _ in range(draw.randrange(9))] + part * draw.randint(1, 6) + part[:draw.randrange(9)] + part * draw.randint(0, 3)
        words[draw.randrange(len(words))] = 0
        numbers = np.unique(words, return_inverse=True)[1]
        assert list(map(tuple, periodic_runs.find_runs(numbers).tolist())) == all_runs(words), words


def test_texts_without_their_repeats(docs, rows):
    def plain(row):
        words = WORD.findall(row[1] or "")
        if len(words) > 1000:  # the long text says "a b" again and again
            assert words == ["a", "b"] * 3000
            return row[0], [(0, 6000, 2)], "a b"
        runs = all_runs(words)
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        return row[0], runs, " ".join(w for i, w in enumerate(words) if i not in gone)

    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs.collapse_runs(docs).collect()]
    want = sorted(map(plain, rows), key=key)
    assert sorted(got, key=key) == want
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    summary = []
    for doc_id, runs, text in want:
        s, length, q = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        summary.append((doc_id, len(runs), s, length, q, runs and 1000 * length // q or None, sha("".join("%d,%d,%d\n" % r for r in runs)), sha(text)))
    order = lambda r: (r[0] is None, r[0] or 0, r[7])
    assert sorted(map(tuple, periodic_runs.summarise_runs(docs).collect()), key=order) == sorted(summary, key=order)
    assert periodic_runs.summarise_runs(docs.limit(0)).count() == 0


#: Made-up notices and the labels that their signatures give.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    "This work is licensed under the GNU General Public License, version 3.": {"gpl-3.0"},
    "GNU Lesser General Public License": {"lgpl"},
    "shared under CC-BY-NC 4.0!": {"cc-by-nc-4.0"},
    "released under the MIT licence; (c) nobody": {"mit"},
    "Copyright (c) 2019 - 2021 somebody": {"copyright"},
    "Tous droits réservés": {"reserved"},
    "ich fahre mit Lizenz und apache": set(),
}


def test_notices_and_their_labels(spark):
    rows = [(i, f"eins zwei {t} drei") for i, t in enumerate(NOTICES)]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r["text"][10:-5]: {h["label"] for h in r["notices"]} for r in found} == NOTICES


def test_outer_notice_wins(spark):
    text = "x mit license. Licensed under the terms of the MIT License y gpl " + "gpl - " * 300
    notices = licenses.scan(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()["notices"]
    assert [tuple(h) for h in notices[:3]] == [(1, 3, "mit", "name"), (3, 11, "mit", "grant"), (12, 13, "gpl", "name")] and len(notices) == 303


@given(st.data())
@settings(max_examples=600, deadline=None)
def test_every_match_holds_its_keyword(data):
    kind, _, keyword, pattern = data.draw(st.sampled_from(licenses.signatures()))
    match = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True, alphabet=st.characters(codec="utf-8", categories=("Ll", "Nd", "Zs"))))
    assert keyword in f" {match} " and kind in licenses.TRUST
    assert any(root in match for root in licenses.ROOTS)


def test_phrases_match_a_plain_reading(spark, docs, rows):
    extra = ["CC-BY cc by, cc\nby General PUBLIC license", "all rights reserved " * 900, "accc by cc bye éall rights reserved", "[General_public.license]"]
    more = [(100 + i, t, None, None, None, None, None, None) for i, t in enumerate(extra)]
    split = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

    def plain(row):
        words = split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        return row[0], len(words), len(at), min(at, default=None), max(at, default=None), {x for _, x in places}

    found = licenses.scan(docs.unionAll(spark.createDataFrame(more, DOCS)))
    starts = F.transform("phrases", lambda h: h["start"])
    got = [(*r[:5], set(r[5])) for r in found.select("doc_id", "n_words", F.size("phrases"), F.array_min(starts), F.array_max(starts), "phrases.label").collect()]
    assert all(any(root in phrase for root in licenses.ROOTS) for phrase in licenses.PHRASES)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=key) == sorted(map(plain, rows + more), key=key)
