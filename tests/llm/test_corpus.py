"""The corpus operators against plain restatements, on small made-up documents with odd rows."""

from __future__ import annotations

import collections
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import language, line_dedup, ngram_model, packing, personal_data, phrases, quality, simhash, toxicity, url_filter
from tidewater.llm.cuckoo import CuckooFilter

LINE = "this line stands in many of the documents"
SCHEMA = "doc_id long, text string, words string, dropped int"
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
#: Made-up texts; the columns ``words`` and ``dropped`` clash with names the operators use inside.
ROWS = [
    (1, f"{LINE}\nown words of the first text\r\n", "x", 1),
    (2, f"  {LINE.upper()}\t\nsomething else entirely", None, None),
    (3, f"{LINE}\n{LINE}\nlast holder", "y", 2),
    (4, None, "z", 3),
    (5, "", "z", 3),
    (6, " \n\t", None, 3),
    (7, f"before {PASSAGE} after", "x", 1),
    (8, "short", "x", 1),
    (9, "write to someone@example.org or +1 (423) 555-7379, from 10.0.0.255 not 10.0.0.256", "x", 1),
    (9, "short", "x", 1),
    (None, "short", "x", 1),
    (10, "lang text " * 3000, "x", 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    ids = collections.Counter((d, tuple(plain.encode(t or "", add_special_tokens=False).ids + [1])) for d, t, *_ in ROWS)
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=40, window=4)
    pieces = packing.pack_documents(docs.coalesce(1), path, 1, limits).collect()
    assert sum(p.length for p in pieces) == sum(len(i) * n for (_, i), n in ids.items())
    sequences = collections.defaultdict(list)
    for p in pieces:
        assert any(zlib.crc32(np.array(i[p.start : p.start + p.length], "<u4").tobytes()) == p.ids_crc32 for d, i in ids if d == p.doc_id and len(i) == p.doc_tokens)
        sequences[p.sequence_id].append((p.offset, p.length, p.loss_tokens))
    for parts in sequences.values():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and len(parts) <= 3 and sum(x[2] for x in parts) <= 40


def test_cuckoo_filter_inserts_and_deletes():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    known = CuckooFilter(16)
    known.insert(keys)
    assert CuckooFilter.from_bytes(known.to_bytes()).contains(keys).all()
    known.delete(keys[:2500])
    assert known.contains(keys[2500:]).all() and known.contains(keys[:2500]).mean() < 0.01


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_deletion_from_many_layers_loses_no_other_key(seed):
    keys = np.random.default_rng(seed).integers(0, 1 << 63, 120_000).astype(np.uint64) * np.uint64(2)
    known = CuckooFilter()
    known.insert(keys)
    known.delete(keys[::2])
    assert len(known.layers) > 3 and known.contains(keys[1::2]).all() and known.contains(keys[::2]).mean() < 0.01


def test_repeated_lines_go_and_deletion_restores(spark, docs, scratch, monkeypatch):
    index = line_dedup.LineIndex(spark, scratch, shards=3)
    index.insert(docs)
    cleaned = {(r.doc_id, r.words): r for r in index.clean(docs).collect()}
    assert index.clean(docs).count() == len(ROWS)
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 1)
    assert {(r.doc_id, r.words): r for r in index.clean(docs).collect()} == cleaned
    assert cleaned[1, "x"].text == "own words of the first text\r\n" and cleaned[2, None].text == "something else entirely"
    assert cleaned[3, "y"].text == ROWS[2][1] and cleaned[4, "z"].line_counts == (1, 0)
    index.delete(docs.where("doc_id = 3"))
    assert {r.doc_id: r.text for r in index.clean(docs.where("doc_id < 3")).collect()} == {1: ROWS[0][1], 2: ROWS[1][1]}


def test_near_duplicates_match_brute_force(spark, docs):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(d, t) for d, t, *_ in ROWS if d] + [(100 + i, base.replace(f"w{i * 7} ", "changed ", 1)) for i in range(12)]
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = [(d, simhash.simhash((t or "").encode(), 3) & (1 << 64) - 1) for d, t in rows]
    group = {p: p for _, p in prints}
    for _ in prints:
        for a in group:
            group[a] = min(group[b] for b in group if (a ^ b).bit_count() <= 2)
    first = {g: min(d for d, p in prints if group[p] == g) for g in group.values()}
    assert got == {(d, format(p, "016x")): first[group[p]] for d, p in prints}


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 6, 7])
def test_close_fingerprints_are_all_found(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    prints = {0, -1}
    for start in rng.integers(-(1 << 63), 1 << 63, 12).tolist():
        for _ in range(12):
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False))
            prints.add(int(np.array([(start % (1 << 64)) ^ flips], np.uint64).view(np.int64)[0]))
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits)
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits}
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_phrases_and_near_matches(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (2, "short"), (3, None), (4, ""), (5, PASSAGE.replace("eta theta", "eta extra theta"))], "item_id long, text string")
    found = {(r.doc_id, r.n_words): r for r in phrases.contamination(spark, docs, items).collect()}
    assert sum(1 for r in phrases.contamination(spark, docs, items).collect()) == len(ROWS)
    hit = found[7, 17]
    assert (hit.n_hit, hit["items"], hit.contaminated, hit.n_near) == (15, ["1"], True, 0)
    assert found[8, 1].contaminated and found[4, 0].n_hit == 0 and not found[10, 6000].contaminated


def test_stages_judge_rows_not_ids(spark, scratch):
    """Ids that are null, repeated with their row, or shared by different texts. The texts are made up."""
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (2, three), (2, PASSAGE), (None, PASSAGE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter([(1, one), (None, two), (2, three), (2, PASSAGE)])
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert collections.Counter(map(tuple, clean.collect())) == collections.Counter(rows[:6])


def test_quality_rules_and_statistics(spark, docs):
    rng = np.random.default_rng(2)
    share = rng.random(600)
    rules = quality.learn_rules({"symbol_share": share, "n_words": rng.random(600)}, share > 0.7)
    assert {c.name for c in rules[0]} == {"symbol_share"} and abs(max(c.value for c in rules[0]) - 0.7) < 0.05
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None), (99, 1)], "doc_id long, quality int")
    judged = quality.judge_quality(docs, labels).collect()
    assert len(judged) == len(ROWS)
    for r in judged:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        seen = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.quality.n_words, r.quality.word_chars, r.quality.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))


def test_personal_data(spark, docs):
    found = {r.doc_id: r.personal for r in personal_data.find_personal_data(docs.where("text != 'short'")).collect()}
    text = ROWS[8][1]
    assert [text[a:b] for k in personal_data.KINDS for a, b in found[9][k]] == ["someone@example.org", "10.0.0.255", "+1 (423) 555-7379"]


def card_number(rng, right: bool = True) -> str:
    """A made-up card number of 16 digits that passes the Luhn check, or fails it."""
    head = [int(d) for d in rng.integers(1, 10, 15)]
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(head))
    return "".join(map(str, [*head, (-total + (not right)) % 10]))


def test_neighbouring_numbers_are_found(spark):
    """Two cards, or a phone and an IP address, make one longer match that is not valid. All numbers are made up."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        card, phone = card_number(rng, i % 3 > 0), f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
        rows.append((i, f"paid with {card} {card_number(rng)} today" if i % 2 else f"call {phone} 190.137.223.{i % 250} now, card {card} then"))
    cards, call = f"{card_number(rng)} {card_number(rng)}", "+1 (826) 555-4081"
    rows += [(1000, f"paid with {cards} today"), (1001, f"call {call} 190.137.223.204 now")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[1000].text[a:b] for a, b in found[1000].personal.more_card] == cards.split()
    assert [found[1001].text[a:b] for a, b in found[1001].personal.more_phone] == [call]


def test_mentions_are_no_addresses(spark):
    """Spelled-out addresses are found, ordinary text around an @ is not. All names and addresses are made up."""
    rng = np.random.default_rng(5)
    words = "river stone garden window letter music the of with about evening morning we they saw took".split()
    rows = []
    for i in range(400):
        plain = list(rng.choice(words, 40))
        plain[20] = f"{rng.choice(words)}.{rng.choice(words)}{i}@{rng.choice(words)}{rng.choice(['', '.example'])}.{rng.choice(['org', 'com'])}"
        rows.append((i, " ".join(plain)))
    spelled = "jane.miller3 (at) garden (dot) example (dot) org"
    rows += [(1000, f"please write to {spelled} about the music"), (1001, "thanks @john for the letter"), (1002, "hello @ the park. We saw the river"), (1003, "thanks @john.smith for the letter"), (1004, "they look at the dot com years")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: [found[i].text[a:b] for a, b in found[i].personal.more_email] for i in range(1000, 1005)} == {1000: [spelled], 1001: [], 1002: [], 1003: [], 1004: []}


def test_span_examples_come_from_every_text(spark):
    """Also from the last of many texts and from all addresses of one. All numbers and addresses are made up."""
    many = spark.range(21_000).selectExpr("id AS doc_id", "'paid with 4111111111111111 today' AS text")
    assert [(r.kind, r.label, r.n) for r in personal_data.span_examples(many).groupBy("kind", "label").agg(F.sum("n").alias("n")).collect()] == [("card", 1.0, 21_000)]
    text = ", ".join(f"write to jane{i}@garden.example.org" for i in range(9))
    right = personal_data.span_examples(spark.createDataFrame([(1, text)], "doc_id long, text string")).where("label = 1").agg(F.sum("n")).first()[0]
    assert right >= 9 * len(personal_data.SPELLED)


def test_host_list_at_fetch_time(spark):
    changes = spark.createDataFrame(
        [("Bad.example.org.", "spam", True, 10), ("bad.example.org", "spam", True, 15), ("bad.example.org", "spam", False, 20), ("bad.example.org", "spam", True, 30), (None, None, True, 1)],
        "entry string, category string, listed boolean, at long",
    ).withColumn("changed_at", F.timestamp_seconds("at"))
    rows = [(f"https://user@www.bad.example.org:80/{t}", t) for t in (9, 10, 19, 20, 29, 30)] + [("http://notbad.example.org", 12), (None, 12), ("https://bad.example.org", None)]
    captures = spark.createDataFrame(rows, "url string, at long").withColumn("fetched_at", F.timestamp_seconds("at"))
    got = {(r.url, r.at): r.listing.blocked for r in url_filter.judge_captures(captures, changes).collect()}
    assert [got[r] for r in rows] == [False, True, True, False, False, True, False, False, False]


def test_toxicity_knows_unseen_misspellings(spark):
    rng = np.random.default_rng(3)
    plain = [" ".join(rng.choice(["river", "stone", "garden", "window", "letter", "music"], 40)) for _ in range(200)]
    rows = [(i, t + (" you wretchedfool" if i % 4 == 0 else ""), int(i % 4 == 0)) for i, t in enumerate(plain)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(1000, plain[0] + " you wretchedfoool"), (1001, plain[1]), (1002, None), (1003, "")], "doc_id long, text string")
    scored = {r.doc_id: r.toxicity for r in toxicity.toxicity(labelled.select("doc_id", "text").unionByName(asked), labelled.select("doc_id", "toxic")).collect()}
    assert scored[1000] > 0.5 > scored[1001] and 0 <= scored[1002] == scored[1003] <= 1


def test_language(spark):
    texts = {"aa": "the thing that they thought through", "bb": "szczęście przyszło wczoraj wieczorem"}
    learn = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate(texts.items())] + [(9, None, "aa"), (8, "x", None)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "those things there"), (2, "wczoraj przyszedł"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {r.doc_id: r.language.lang for r in language.identify(asked, learn).collect()} == {1: "aa", 2: "bb", 3: "und", 4: "und"}


def test_language_samples_the_smallest_hashes(spark):
    """More documents than are sampled, one language far ahead, ids repeated in two languages."""
    rows = [(i, "text", "aa") for i in range(3000)] + [(i, "text", "bb") for i in range(40)] + [(5, "text", "aa"), (None, "text", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    order = {r.doc_id: r.h for r in docs.select("doc_id", F.xxhash64("doc_id").alias("h")).collect()}
    got = [tuple(r) for r in language._sample(docs, 25).collect()]
    assert sorted(got) == sorted((i, k) for k, n in (("aa", 3000), ("bb", 40)) for i in sorted(range(n), key=order.get)[:25])


def test_symbols_are_no_letters(spark):
    learn = spark.createDataFrame([(1, "the thing that they thought through", "aa")], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "😀🎉 🚀"), (2, "𐐀𐐁𐐂")], "doc_id long, text string")
    found = {r.doc_id: r.language for r in language.identify(asked, learn).collect()}
    assert tuple(found[1]) == ("und", 0.0) and found[2].lang == "aa"
    assert (language.text_vectors(["the 😀 thing".encode()]) == language.text_vectors([b"the  thing"])).all()


def test_ngram_scores(spark, docs):
    held = F.coalesce(F.col("doc_id") == 7, F.lit(False))
    scored = ngram_model.score_texts(docs, held, chunk_bytes=200, shard_bytes=500).collect()
    tokens = [((t or "").lower().split() + [None], d == 7) for d, t, *_ in ROWS]
    count = collections.Counter(w for words, out in tokens if not out for w in words)
    total, types = sum(count.values()), len(count)
    expected = sorted((len(w), sum(count[x] > 0 for x in w), round(sum(np.log10((count[x] + 0.5) / (total + 0.5 * (types + 1))) for x in w), 6)) for w, _ in tokens)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in scored) == expected
    assert {r.train_tokens for r in scored} == {total} and all(r.score <= 0 for r in scored)
