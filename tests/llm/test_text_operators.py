"""Operators on documents against brute force, on small made-up tables with odd rows."""

import hashlib
import os
import random
import re

import pytest

from tidemart.llm import licences, lines, mixing, near_copies, packing, quality, repeats, sharding
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, shard string, row int"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, copies, edited copies, repeats, nulls and blanks."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéü", k=rng.randint(2, 7))) for _ in range(400)]
    made = ["\n".join(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    for i in range(12):
        edited = made[i].split(" ")
        edited[len(edited) // 2] = "EDITED"
        made.append(" ".join(edited))
    made += [made[0], made[0].upper(), "a b c " * 300, made[1] + "\n" + made[2], None, "", " \n\t", "one", "one",
             "Licensed under the Apache License, Version 2.0.", "x" * 3000]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", ["a", "b", None][i % 3], "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def lowered(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_copies_equal_brute_force(docs, texts):
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if (w := lowered(t)) else set() for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: r for r in near_copies.near_copies(docs, words=2).collect()}
    assert {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)} == {
        i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()}


def test_repeated_passages_equal_brute_force(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - 399):
            seen[d[i:i + 400]] = seen.get(d[i:i + 400], 0) + 1
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for j in range(len(d) - 399):
            if seen[d[j:j + 400]] > 1:
                gone[j:j + 400] = b"\1" * 400
        assert bytes(found[i].kept) == bytes(b for b, g in zip(d, gone) if not g)


def test_lines_equal_brute_force(docs, texts):
    earlier, expected = [], {}
    for i, t in enumerate(texts):
        stay = []
        for line in (t or "").split("\n"):
            w = lowered(line)
            s = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
            if not any(100 * len(s & e) >= 80 * len(s | e) for e in earlier if s):
                stay.append(line)
            earlier.append(s)
        expected[i] = "\n".join(stay)
    assert expected == {r.doc_id: r.text or "" for r in lines.remove_repeated_lines(docs).collect()}


def test_shingles_of_lines_travel_without_the_line(docs, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted"))
        return stored(df)

    stored = lines.stored
    monkeypatch.setattr(lines, "stored", noted)
    lines.remove_repeated_lines(docs).count()
    # Every line has several rare shingles and most of those occur once: they are most of what is shuffled.
    exploded = [p for p in plans if "posexplode" in p]
    sent = [x for p in exploded for x in re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(token", p)]
    assert [re.sub(r"#\d+L?", "", x) for x in sent] == ["n, pos, token"]


def test_only_texts_that_lose_rare_lines_are_shuffled(spark, monkeypatch):
    sent, marked = [], lines.marked

    def noted(df, ids, *name):
        if "row" in df.columns and not name:
            sent.extend(r.id for r in ids.select("id").collect())
        return marked(df, ids, *name)

    monkeypatch.setattr(lines, "marked", noted)
    monkeypatch.setattr(lines, "COMMON", 1, raising=False)
    # Invented texts: a line that all have in other letters, a copy of a text, a line that comes twice, a repeated id.
    rows = [(1, "All rights reserved\nfirst"), (2, "second\n\nALL rights reserved"), (3, "second\n\nall rights reserved"),
            (4, "all rights  reserved\nfourth\nall rights reserved"), (5, "fifth\nfirst"), (6, "sixth"), (7, "all rights reserved\n7"),
            (7, "8\n9"), (None, "first"), (8, None)]
    done = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.text, r.n_removed) for r in done), key=repr) == sorted([
        (1, "All rights reserved\nfirst", 0), (2, "second\n", 1), (3, "", 2), (4, "fourth", 2), (5, "fifth", 1), (6, "sixth", 0),
        (7, "7", 1), (7, "9", 1), (None, "first", 0), (8, None, 0)], key=repr)
    assert sorted(sent) == [5, 7]


def test_repeated_rows_make_no_links(spark):
    numbers = lambda start, n: " ".join(str(i) for i in range(start, start + n))
    # The two texts share their first 40 words, too few to be similar.
    rows = [(1, numbers(0, 80))] * 3 + [(2, numbers(0, 40) + " " + numbers(200, 9))] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert all(r.kept for r in near_copies.near_copies(docs).collect())
    assert {r.n_removed for r in lines.remove_repeated_lines(docs).collect()} == {0}


def test_packing_round_trip(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    path = str(tmp_path / "pieces")
    packing.token_pieces(docs, packing.vocabulary_path(), capacity=64).write.parquet(path)
    rows = packing.pack_pieces(spark.read.parquet(path), capacity=64).collect()
    back, filled = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        back[r.doc_id] = back.get(r.doc_id, b"") + bytes(r.ids)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and len(filled) <= sum(filled.values()) / 64 * 1.05 + 1
    for i, t in enumerate(texts):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        assert back[i] == b"".join(x.to_bytes(4, "little") for x in ids)


def test_millions_of_spaces_become_tokens():
    text = "a" + " " * 2_000_000 + "b"
    assert packing.token_ids(text, packing.vocabulary_path()) == [64, *[220] * 1_999_999, 275]


def test_quality_counts_and_empty_texts(docs, texts):
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        inside = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(w), len(inside))
        assert found[i].base_failed == (len(w) < 50 or len(inside) * 2 > len(w))
    assert found[0].shard == "clash"


def test_shards_are_even_and_gapless(docs):
    rows = sharding.shard_by_size(docs, F.lit(10), F.col("text"), 7).collect()
    for shard in range(7):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    counts = [sum(r.shard == s for r in rows) for s in range(7)]
    assert max(counts) - min(counts) <= 2


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame([(i, "abc"[i % 3 * (i % 7 > 0)], 1 + i % 5) for i in range(900)], "doc_id long, source string, n int")
    mix = lambda: mixing.mix_sources(docs, F.col("doc_id"), F.col("source"), F.col("n"), F.lit(1.0)).collect()
    rows = mix()
    assert sorted(rows) == sorted(mix())
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(sum(r.size for r in rows))
    for source, target in targets.items():
        assert sum(r.size * r.copies for r in rows if r.source == source) == pytest.approx(target, abs=3)


def test_quality_weight_reads_the_whole_text(spark):
    # Made-up texts that all end alike.
    plain = " ".join(f"word{i}" for i in range(80))
    rows = [(0, plain), (1, "buy it now " * 30 + plain), (2, plain.replace(" ", " # ")), (3, "same\n" * 40 + plain)]
    docs = spark.createDataFrame([(i, text + " The end.") for i, text in rows], "doc_id long, text string")
    weight = {r.doc_id: r.quality for r in mixing.with_quality(docs, F.col("text")).collect()}
    assert weight[0] == 1 and max(weight[i] for i in (1, 2, 3)) < 0.8


def test_licences(spark, docs):
    known = spark.createDataFrame(licences.NOTICES, "licence string, notice string")
    found = licences.scan_licences(docs, known).collect()
    assert [(r.text[:8], r.licence, r.containment) for r in found] == [("Licensed", "Apache-2.0", 1.0)]


def test_usual_licence_wordings(spark):
    # Made-up sentences around usual notices.
    gnu = ("modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the "
           "License, or (at your option) any later version. It comes without any warranty.")
    full = dict(row for row in licences.NOTICES if len(row[1]) > 600)
    wanted = [("MIT", "Our tool is licensed under the MIT License and costs nothing."),
              ("Apache-2.0", "You may use all of it under the terms of the Apache License 2.0 if you like."),
              ("GPL-2.0", gnu.format("General Public License", "2")), ("GPL-3.0", gnu.format("General Public License", "3")),
              ("LGPL-2.1", gnu.format("Lesser General Public License", "2.1")),
              ("AGPL-3.0", gnu.format("Affero General Public License", "3")),
              ("CC-BY-4.0", "The pictures are shared under a Creative Commons Attribution 4.0 International License."),
              *[(name, "Copyright 2020 Some Person\n" + text.replace(" without ", " with no ", 1)) for name, text in full.items()]]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(wanted)], "doc_id long, text string")
    known = spark.createDataFrame(licences.NOTICES, "licence string, notice string")
    found = {(r.doc_id, r.licence) for r in licences.scan_licences(docs, known).collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(wanted)}


@pytest.mark.parametrize("apply", [
    near_copies.near_copies, repeats.remove_repeats, lines.remove_repeated_lines, quality.judge_documents,
    lambda d: sharding.shard_by_size(d, F.length("text"), F.col("text"), 3),
    lambda d: mixing.mix_sources(d, F.col("doc_id"), F.col("source"), F.length("text"), F.lit(1))])
def test_empty_table_and_null_rows(spark, apply):
    assert apply(spark.createDataFrame([], SCHEMA)).collect() == []
    assert len(apply(spark.createDataFrame([(None,) * 6] * 2, SCHEMA)).collect()) == 2
