"""The filter audit against sets of ids, on small made-up documents with odd rows."""

from __future__ import annotations

import collections
import itertools
import re

import numpy as np
import pytest

from tidewater.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(120))
#: Made-up documents; ``part`` and ``E`` clash with names the audit uses inside.
ROWS = [
    (1, LONG, "en", "x", 1),
    (2, LONG, "fr", "x", 1),
    (3, "TOO SHORT", "en", "x", 1),
    (4, None, "en", None, 1),
    (5, "", None, "x", None),
    (6, "same word " * 100, "en", "x", 1),
    (7, "same word " * 100, "en", "x", 1),
    (7, "same word " * 100, "en", "x", 1),
    (8, f"{LONG} #tag", "fr", "x", 1),
    (None, LONG, "en", "x", 1),
    (None, "of no other", "en", "x", 1),
]
LABELS = [(1, 1, 0), (2, 1, 0), (3, 0, 1), (6, 1, 1), (6, 0, 0), (8, 1, None), (None, 1, 1)]


def failures(doc_id, text, first):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    late = text in first and (doc_id is None or first[text] < doc_id)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": late,
    }


def test_every_order_matches_plain_filtering(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, part string, E int").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    flags = filter_audit.document_failures(docs, labels)
    steps = filter_audit.audit_orders(filter_audit.removed_after(filter_audit.posting_lists(flags, [*"ABCDE", "good", "bad"], range_rows=2), 5, ["good", "bad"]), "ABCDE")
    got = {(r.part, r.filter_order, r.step): r for r in steps.collect()}
    first: dict = {}
    for d, t, *_ in ROWS:
        if d is not None:
            first[t or ""] = min(first.get(t or "", d), d)
    good, bad = {d for d, q, _ in LABELS if q == 1 and d}, {d for d, _, t in LABELS if t == 1 and d}
    assert len(got) == 3 * 600
    for part in ("en", "fr", ""):
        rows = [(d, failures(d, t, first)) for d, t, lang, *_ in ROWS if (lang or "") == part]
        shapley = collections.Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = rows
            for step, c in enumerate(order, 1):
                gone, left = [r for r in left if r[1][c]], [r for r in left if not r[1][c]]
                shapley[c] += len(gone)
                r = got[part, order, step]
                assert (r.kept, r.removed, r.redundant) == (len(left), len(gone), sum(f[c] for _, f in rows) - len(gone))
                assert r.unique_fails == sum(f[c] and sum(f.values()) == 1 for _, f in rows)
                assert (r.good, r.bad) == (sum(d in good for d, _ in gone), sum(d in bad for d, _ in gone))
        for (p, order, step), r in got.items():
            assert p != part or r.shapley == shapley[order[step - 1]]


@pytest.mark.parametrize("seed", range(5))
def test_merges_match_sets(seed):
    rng = np.random.default_rng(seed)
    lists = [np.flatnonzero(rng.random(30_000) < share).astype("<i4") for share in (0.5, 0.001, 0.0, 0.2)]
    assert filter_audit.union(lists).tolist() == sorted(set().union(*(x.tolist() for x in lists)))
    for a, b in itertools.permutations(lists, 2):
        assert filter_audit.without(a, b).tolist() == sorted(set(a.tolist()) - set(b.tolist()))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    lists = filter_audit.posting_lists(filter_audit.document_failures(docs, labels), [*"ABCDE"])
    assert filter_audit.audit_orders(filter_audit.removed_after(lists, 5), "ABCDE").count() == 0
