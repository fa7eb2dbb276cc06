"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from easel.llm import (
    language_id,
    length_buckets,
    lexicon_bpe,
    ordinal_quality,
    pii,
    simhash,
    spot_signatures,
    target_ratio,
    token_counts,
    warc,
)
from easel.llm.queries import vocabulary_text

ODD = [None, "", "   \n\t", "!!! ###", "x", "word " * 20_000, "é" * 3_000, "one two", "one two"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "kept", 7) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, Kept string, n_tokens long")


def prose(rng, words, count):
    return " ".join(rng.choice(words) for _ in range(count))


def test_encoding_equals_the_tokenizers_library(spark, odd):
    vocabulary = vocabulary_text("word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary)
    extra = ["I'm HERE, it's 1234!", "a<|endoftext|>b", "ΟΔΟΣ İx", "x\x1cy z　w", "漢字 😀 ½²", "é ﬁ $$$"]
    rows = odd.unionByName(spark.createDataFrame([(100 + i, t, "", 0) for i, t in enumerate(extra)], odd.schema))
    for lexicon_size in (0, 3, 1000):
        for row in lexicon_bpe.encode(rows, vocabulary, lexicon_size).join(rows.select("doc_id", "text"), "doc_id").collect():
            ids = library.encode(row["text"] or "", add_special_tokens=False).ids
            assert (row["token_ids"], row["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))
    assert lexicon_bpe.encode(odd.limit(0), vocabulary).count() == 0


def test_transducer_finds_its_words_only():
    pieces = lexicon_bpe.WordPieces(vocabulary_text("word_bpe_49k.json"))
    words = ["sting", "ring", "rings", "a", "stings", "über"]
    lexicon = lexicon_bpe.Lexicon.mapped(lexicon_bpe.Lexicon.compile(words, pieces).packed())
    order = sorted(words, key=str.encode)
    asked = [*words, "st", "ringsx", "", "q"]
    assert list(lexicon.numbers(asked)) == [order.index(w) if w in order else -1 for w in asked]
    assert len(lexicon.arrays["final"]) < len({w[:i] for w in words for i in range(len(w) + 1)})


def test_close_fingerprints_link_like_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_SIZE", 16)
    monkeypatch.setattr(simhash, "SHARD_SIZE", 40)
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(60)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(12)}
    values = sorted(np.array(list(values), "u8").view("i8").tolist())
    group = {v: v for v in values}
    for a, b in combinations(values, 2):
        if bin((a ^ b) & (2**64 - 1)).count("1") <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {v: low if g == high else g for v, g in group.items()}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = simhash.connected_components(simhash.close_links(prints, 2)).collect()
    assert {v: g for v, g in group.items()} == {v: v for v in values} | {r["node"]: r["label"] for r in found}


def test_near_duplicates_of_odd_texts(odd):
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(odd).collect()}
    assert [found[i] for i in (0, 1, 2)] == [(0, 0)] * 3 and found[8] == (found[7][0], 7)
    assert simhash.near_duplicates(odd.limit(0)).count() == 0
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and {0, 7} <= {r["doc_id"] for r in kept.collect()} <= {0, 3, 4, 5, 6, 7}


def test_languages_are_told_apart_on_held_out_texts(spark, odd):
    rng = random.Random(1)
    words = {"aa": "the and with thing".split(), "bb": "der und mit ding".split(), "cc": "le et avec chose".split()}
    rows = [(lang, prose(rng, words[lang], 12)) for lang in words for _ in range(60)]
    texts = spark.createDataFrame(rows, "lang string, text string")
    model = language_id.fit(texts)
    held_out = [(lang, prose(rng, words[lang], 12)) for lang in words for _ in range(20)]
    assert np.mean([model.predict(t)[0] == lang for lang, t in held_out]) > 0.95
    found = odd.select(language_id.predict(model, F.col("text")).alias("f")).select("f.*").collect()
    assert [tuple(r)[:2] for r in found[:4]] == [("und", 0.0)] * 4 and all(0 <= r["score"] <= 1 for r in found)
    assert language_id.fit(texts.limit(0)).predict("any text") == ("und", 0.0, True)


@pytest.mark.parametrize("languages", [2, 4, 7, 12])
def test_codewords_differ(languages):
    codes = language_id.codewords(languages)
    assert all((a != b).any() for a, b in combinations(codes, 2)) and set(codes.ravel()) <= {-1, 1}


def test_grades_are_recovered_from_words(spark):
    rng = random.Random(2)
    plain = [f"w{i}" for i in range(50)]
    rows = [(g, prose(rng, plain, 30) + (" vile", " **** **** ****", "")[g]) for g in (0, 1, 2) for _ in range(150)]
    model = ordinal_quality.fit(spark.createDataFrame(rows, "grade int, text string"))
    kept = [[model.tails(prose(rng, plain, 30) + end)[1] > 0.5 for _ in range(20)] for end in (" vile", " **** **** ****", "")]
    assert [np.mean(k) for k in kept] == pytest.approx([0, 0, 1], abs=0.1)
    assert ordinal_quality.CumulativeLink.fit([], np.zeros(0, int)).tails(None).shape == (0,)


def test_quality_rules_match_counting_by_hand(spark, odd):
    text = "a b c d a b c\nx y\nx y\n \n#1 | e"
    rows = odd.select("doc_id", "text").unionByName(spark.createDataFrame([(50, text)], "doc_id long, text string"))
    ratios = target_ratio.fit_ratios(rows, rows.filter("doc_id = 50"))
    judged = rows.select("doc_id", target_ratio.verdict(F.col("text"), ratios).alias("v")).select("doc_id", "v.*")
    found = {r["doc_id"]: tuple(r)[1:7] for r in judged.collect()}
    assert found[50] == (14, 15, 2, 1, 6, True)
    assert found[0] == found[1] == found[2] == (0, 0, 0, 0, 0, True) and found[5] == (20_000, 80_000, 0, 0, 20_000, True)
    assert judged.filter("kept").count() == 0


def test_signature_likeness_is_jaccard(spark, odd):
    rows = odd.select("doc_id", spot_signatures.signatures(F.col("text")).alias("s"))
    pairs = rows.crossJoin(rows.select(F.col("doc_id").alias("other"), F.col("s").alias("t")))
    found = pairs.select("*", spot_signatures.likeness(F.col("s"), F.col("t")).alias("near")).collect()
    assert all(r["near"] == len({*r["s"]} & {*r["t"]}) / len({*r["s"]} | {*r["t"]}) for r in found)
    spots = spark.createDataFrame([("The old red barn is near the lake.",)], "text string")
    want = F.sort_array(F.array(F.hash(F.lit("the"), F.lit("old"), F.lit("red")), F.hash(F.lit("is"), F.lit("near"), F.lit("lake"))))
    assert spots.filter(spot_signatures.signatures(F.col("text")) == want).count() == 1


def test_personal_data(spark, odd):
    model = pii.Detector.fit()
    text = "mail a.b@c.example or +1 (222) 555-0100, ip 10.0.0.1 not 10.0.0.999, card 4000 0000 0000 0002, id 12345678901"
    assert [(k, text[a:b]) for k, a, b, _ in model.spans(text)] == [
        ("email", "a.b@c.example"), ("phone", "+1 (222) 555-0100"), ("ip", "10.0.0.1"), ("card", "4000 0000 0000 0002"),
    ]
    loose = model.spans("call (222) 555-0100 now")
    assert [(k, strict) for k, _, _, strict in loose] == [("phone", False)]
    clean = [r[0] for r in odd.select(pii.redact(model, F.col("text"))).collect()]
    assert clean == ODD
    assert spark.createDataFrame([(text,)], "t string").select(pii.redact(model, F.col("t"))).first()[0].startswith("mail <email> or <phone>,")


def test_emails_match_the_plain_pattern():
    rng = random.Random(3)
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3_000):
        text = "".join(rng.choice("ab@@..-_ %é") for _ in range(25))
        assert [(a, b) for a, _, b in pii._emails(text)] == [m.span() for m in plain.finditer(text)]


def test_ratios_do_not_depend_on_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(target_ratio, "BUCKETS", 64)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(90)]
    docs = [(i, prose(rng, words[: 60 + 30 * (i % 2)], 80)) for i in range(40)]
    found = []
    for copies in (1, 5):
        rows = spark.createDataFrame([(i + 100 * c, t) for i, t in docs for c in range(copies)], "doc_id long, text string")
        found.append(target_ratio.fit_ratios(rows, rows.filter("doc_id % 2 = 0")))
    assert np.allclose(*found) and max(found[0]) > 0.1 > -0.1 > min(found[0])


def test_archives_round_trip(spark, tmp_folder):
    big = "<p>WARC/1.1\r\n\r\nü</p>" * 80
    pages = [(1, "http://a", big), (2, None, "small"), (3, "http://c", big), (4, "http://d", None), (5, "x\ny", "small"), (6, "http://f", big)]
    rows = spark.createDataFrame(pages, "id long, url string, payload string")
    warc.write_archives(rows, os.path.join(tmp_folder, "archives"))
    found = {r["id"]: tuple(r)[1:] for r in warc.describe_archives(spark, os.path.join(tmp_folder, "archives")).collect()}
    for number, _, payload in pages:
        raw = (payload or "").encode()
        again = ("revisit", 6) if number in (1, 3) else ("response", None)
        assert found[number] == (len(raw), hashlib.sha1(raw).hexdigest(), *again)


def test_repeated_ids_keep_one_record_a_row(spark, tmp_folder, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 6_000)
    rng = random.Random(8)
    payloads = [None, "tiny", *(letter * 1_500 for letter in "abc")]
    pages = [(rng.choice([None, *range(12)]), "u", rng.choice(payloads)) for _ in range(80)]
    warc.write_archives(spark.createDataFrame(pages, "id long, url string, payload string").coalesce(1), f"{tmp_folder}/a")
    wanted = []
    for number, _, payload in pages:
        raw = (payload or "").encode()
        last = max(n for n, _, p in pages if p == payload and n is not None)
        again = len(raw) >= 1_000 and number is not None and number < last
        wanted.append((number, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if again else "response", last if again else None))
    assert Counter(map(tuple, warc.describe_archives(spark, f"{tmp_folder}/a").collect())) == Counter(wanted)
    assert len(glob.glob(f"{tmp_folder}/a/*.gz")) > 10
    warc.write_archives(spark.createDataFrame([], "id long, url string, payload string"), f"{tmp_folder}/none")
    assert warc.describe_archives(spark, f"{tmp_folder}/none").count() == 0


def test_totals_follow_changes_once(spark, tmp_folder):
    totals = token_counts.TokenTotals(spark, tmp_folder)
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long"
    first = [(1, "s", "en", "t", 10), (2, "s", None, "t", 5), (2, "s", None, "t", 5), (None, "s", "en", "t", 99)]
    second = [(1, "s", "de", "t", 7), (2, "s", None, "t", None), (9, "s", "en", "t", None)]
    assert totals.apply("a", spark.createDataFrame(first, schema))
    assert {tuple(r) for r in totals.totals().collect()} == {("s", "en", "t", 1, 10), ("s", None, "t", 1, 5)}
    assert totals.apply("b", spark.createDataFrame(second, schema))
    assert not totals.apply("b", spark.createDataFrame(second, schema))
    assert {tuple(r) for r in totals.totals().collect()} == {("s", "de", "t", 1, 7)}


def test_totals_read_a_row_for_each_batch_and_group(spark, tmp_folder):
    totals = token_counts.TokenTotals(spark, tmp_folder)
    for batch in range(2):
        docs = spark.range(100 * batch, 100 * batch + 100).selectExpr("id AS doc_id", "'s' AS source", "if(id % 2 = 0, 'en', 'de') AS lang")
        totals.apply(str(batch), docs.selectExpr("*", "'t' AS tokenizer", "3L AS tokens"))
    found = totals.totals()
    assert {tuple(r) for r in found.collect()} == {("s", "en", "t", 100, 300), ("s", "de", "t", 100, 300)}
    assert spark.read.parquet(*found.inputFiles()).count() == 4


def test_boundaries_waste_least():
    rng = random.Random(4)
    for _ in range(30):
        lengths = np.array(sorted(rng.sample(range(1, 60), 8)))
        counts = np.array([rng.randrange(1, 9) for _ in lengths])

        def padded(bounds):
            return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))

        best = min(padded([*cut, lengths[-1]]) for cut in combinations(lengths[:-1], 2))
        assert padded(length_buckets.boundaries(lengths, counts, 3)) == best


def test_batches_fit_the_budget(spark, odd):
    lengths = [None, 0, 5000, *(i % 97 for i in range(500))]
    rows = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n long").withColumn("BATCH", F.lit("old"))
    packed = length_buckets.pack(rows, "n", buckets=4, budget=1_000)
    assert packed.count() == len(lengths) and packed.filter("padded_length < n").count() == 0
    sums = packed.groupBy("batch").agg(F.sum("padded_length").alias("all"), F.count("*").alias("rows"), F.countDistinct("bucket").alias("b"))
    assert sums.filter("all > 1000 AND rows > 1 OR b > 1").count() == 0
    assert length_buckets.pack(rows.limit(0), "n").count() == 0


def test_archive_dates_are_utc(spark, tmp_folder):
    zone = spark.conf.get("spark.sql.session.timeZone")
    before = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        warc.write_archives(spark.createDataFrame([(1, "u", "p")], "id long, url string, payload string"), f"{tmp_folder}/a")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_folder}/a/*.gz")).decode()
    found = dt.datetime.fromisoformat(re.search("WARC-Date: (.*)\r", text)[1])
    assert before <= found <= dt.datetime.now(dt.timezone.utc)


def test_frequent_words_are_counted_in_every_text(spark):
    texts = [(f"word{i} word{i}",) for i in range(32)]
    found = lexicon_bpe.frequent_words(spark.createDataFrame(texts, "text string"))
    assert sorted(found) == sorted(f"word{i}" for i in range(32))
