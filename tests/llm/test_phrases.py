"""Benchmark passages in documents against a plain search, digests included, on made-up texts and odd rows."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from tidewater.llm import phrases

ITEM = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items):
    doc, hit, names = words(text), set(), set()
    places = {}
    for i, w in enumerate(doc):
        places.setdefault(w, []).append(i)
    for name, item in items:
        item = words(item)
        size = min(13, len(item))
        for s in range(len(item) - size + 1) if size else ():
            for i in places.get(item[s], ()):
                if doc[i : i + size] == item[s : s + size]:
                    hit.update(range(i, i + size))
                    names.add(str(name))
    digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    return len(doc), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(doc)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_plain_search(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    texts = {(r.doc_id, r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = {tuple(r)[:6] for r in phrases.contamination_report(spark, root).collect()}
    assert got == {(i, *expected(t, items)) for i, t in texts}


def test_blocks_of_items_and_small_segments_change_nothing(spark, scratch):
    docs = spark.createDataFrame([(i, f"a b {ITEM} c" if i % 3 else f"{i} other words") for i in range(40)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"{ITEM} {i}") for i in range(30)] + [(99, "other")], "item_id long, text string")
    index = phrases.build_index(docs, f"{scratch}/index", segment_bytes=200)
    one = phrases.find_phrases(index, items).collect()
    assert sorted(one) == sorted(phrases.find_phrases(index, items, block_bytes=100).collect())
    assert len([r for r in one if r.exact and r.item != "99"]) == 30 * sum(1 for i in range(40) if i % 3)


def test_near_match_at_the_start_belongs_to_its_document(spark):
    first, second, rest = ITEM.split(" ", 2)
    # The second word is the rarest one, so the phrase is placed by it: one word before the document.
    docs = spark.createDataFrame([(1, "nothing here"), (2, f"{second} {first} {rest}, and {first} {rest}"), (3, "nor here")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, ITEM.rsplit(" ", 1)[0])], "item_id long, text string")
    assert {r.doc_id: r.n_near for r in phrases.contamination(spark, docs, items).collect()} == {1: 0, 2: 1, 3: 0}
