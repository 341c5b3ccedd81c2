"""Corpus operators on documents against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import decontamination, language_id, licences, line_dedup, near_duplicates, packing, quality_rules
from tripmart.llm.words import shingle_sets

SCHEMA = "doc_id long, text string, bucket string, component string, words string"  # clashing names on purpose
WORDS = [a + b for a in "ba de fi go ku la mo ne pi ru".split() for b in "n s t la mi ro".split()]


def prose(seed: int, n: int) -> str:
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) for _ in range(n))


def documents(spark, texts, parts=3):
    return spark.createDataFrame([(k, t, "x", "y", "z") for k, t in enumerate(texts)], SCHEMA).repartition(parts, "doc_id")


ODD = [None, "", " \n\t ", "one", "ONE", "one", "É é", "\n\n", "x" * 50_000]


def near_texts() -> list:
    base = prose(1, 120).split()
    texts = [*ODD, " ".join(base), " ".join(base).upper(), prose(2, 3000)]
    for k in range(40):  # a large group of near copies
        own = list(base)
        for place in random.Random(k).sample(range(120), 1 + k % 9):
            own[place] = f"new{k}"
        texts.append(" ".join(own))
    return [*texts, *[prose(k, 80) for k in range(100, 130)]]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, width):
    texts = near_texts()
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts), width).collect()}
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert {k: r.component_id for k, r in got.items()} == dict(enumerate(label))
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in enumerate(sets)}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_a_similar_pair_is_found_among_many_that_share_boilerplate(spark):
    texts = []
    for family in range(4):  # in each, two of 500 documents are similar, all others are just below
        shared = [f"common{family}x{k}" for k in range(88)]
        texts += [" ".join([*shared, *[f"own{family}x{d}x{k}" for k in range(10 if d in (7, 307) else 20)]]) for d in range(500)]
    got = near_duplicates.near_duplicates(documents(spark, texts), width=1).where("component_id != doc_id").collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(500 * family + 307, 500 * family + 7) for family in range(4)}


def test_shingles_do_not_depend_on_neighbouring_texts():
    texts = near_texts()
    together = list(shingle_sets(texts, 2))
    assert all(np.array_equal(own, next(shingle_sets([t], 2))) for own, t in zip(together, texts, strict=True))


def test_lines_stay_in_the_first_document_only(spark):
    texts = [*ODD, "a long shared line\nshort\nown line number one", "  A LONG SHARED LINE \nshort\nown line number two\nown line number two", "a long shared line"]
    got = {r.doc_id: r for r in line_dedup.dedup_lines(documents(spark, texts), batches=3).collect()}
    assert got[9].text == texts[9] and got[9].n_dropped == 0
    assert got[10].text == "short\nown line number two\nown line number two"
    assert (got[11].text, got[11].n_lines, got[11].n_dropped) == ("", 1, 1)
    assert [got[k].text for k in range(9)] == ODD and got[0].n_lines == 1 and got[0].bucket == "x"


def test_packing_is_gapless_and_tight(spark):
    own = random.Random(5)
    lengths = [own.randint(1, 100) for _ in range(3000)] + [100] * 20
    items = spark.createDataFrame([(k, n) for k, n in enumerate(lengths)], "item long, length long").repartition(40)
    bins = {}
    for r in packing.pack(items, capacity=100, slack=1).collect():
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in bins.values():
        ends = [0, *np.cumsum([n for _, n in sorted(placed)]).tolist()]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 100
    assert sum(map(len, bins.values())) == len(lengths)
    assert len(bins) <= 1.05 * sum(lengths) / 100
    assert packing.pack(items.limit(0)).count() == 0


def test_token_pieces_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD[:8], "Don't  stop<|endoftext|> Straße é 42\x1cx", prose(3, 900)]
    pieces = packing.token_pieces(documents(spark, texts), file, capacity=64).orderBy("doc_id", "piece").collect()
    model = Tokenizer.from_file(file)
    for k, text in enumerate(texts):
        own = [r for r in pieces if r.doc_id == k]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == [64 * r.piece for r in own] and all(r.length == 64 for r in own[:-1])


def test_frequent_words_stay_known_when_memory_is_full(monkeypatch):
    from tokenizers import Tokenizer

    class Model:
        """Passes words on to the tokenizer's model and notes them."""

        asked: list[str] = []

        def tokenize(self, word):
            self.asked.append(word)
            return real.model.tokenize(word)

    class Noting:
        model = Model()

        def encode_batch_fast(self, *args, **kwargs):
            return real.encode_batch_fast(*args, **kwargs)

    real = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 8)
    encode = packing.word_encoder(Noting())
    for k in range(1, 40):
        text = f"the {'ab' * k}, the {'ba' * k}"
        assert np.frombuffer(encode(text), "<u4").tolist() == real.encode(text, add_special_tokens=False).ids
    assert Model.asked.count("the") == 1


def test_texts_reach_the_tokenizer_in_small_parts(spark):
    pieces = packing.token_pieces(documents(spark, ["a b"]), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert "MapInArrow" in pieces._jdf.queryExecution().executedPlan().toString()


def test_forward_sum_counts_every_cut():
    pieces = {b" ": 0, b"a": 1, b"b": 2, b" a": 3, b"ab": 4}
    p = np.array([[0.1], [0.2], [0.3], [0.15], [0.25]])
    model = language_id.LanguageModel(["x"], pieces, p)
    assert np.exp(language_id.word_scores(["ab"], model))[0, 0] == pytest.approx(0.1 * 0.2 * 0.3 + 0.15 * 0.3 + 0.1 * 0.25)


def test_languages_of_held_out_documents(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    model = language_id.train(docs.where(~language_id.held_out()), vocabulary, sample_docs=100)
    found = language_id.identify(docs.where(language_id.held_out()), model).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.where("lang is not null and lang_pred != 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    odd = language_id.identify(documents(spark, [*ODD[:3], "12 34", "½ ² ① Ⅷ"]), model).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    untrained = language_id.identify(documents(spark, ["a word"]), language_id.train(docs.limit(0), vocabulary)).collect()
    assert untrained[0].lang_pred == "und"


def test_leaks_are_found_whole_and_nearly_whole(spark):
    items = [prose(k, 40) for k in range(500, 520)]
    edited = items[3].split()
    edited[-1] = "changed"
    texts = [*ODD, prose(1, 300), f"{prose(2, 200)} {items[0].upper()}. {prose(3, 50)}", f"{' '.join(edited)} {prose(4, 10)}", " ".join(items[5].split()[:20]), items[7]]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.leaked_items(documents(spark, texts), benchmark).collect()}
    assert set(got) == {(10, 0), (11, 3), (13, 7)}
    assert got[10, 0].start_word == 200 and got[10, 0].similarity == 1 and 0.8 <= got[11, 3].similarity < 1
    assert decontamination.leaked_items(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_and_unspaced_scripts_leak_too(spark):
    items = ["Name the capital", "zebra", "水的沸点是多少度", "光合作用", "Who?", "..."]
    texts = ["so: name the CAPITAL of it", "name a capital", "a zebra, a zebra", "问题：水的沸点是多少度？一百度", "植物的光合作用很重要", "zebras", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start_word, r.similarity) for r in decontamination.leaked_items(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 0, 1, 1.0), (2, 1, 1, 1.0), (3, 2, 2, 1.0), (4, 3, 3, 1.0)}


def test_text_counts_equal_plain_python(spark):
    texts = [*ODD, "a b c a b c a", "a a a a", "x | y # z\nx | y # z\n\n\nlast", prose(8, 400) + " " + prose(8, 20)]
    docs = documents(spark, texts).withColumn("stratum", F.lit("s"))
    for r in quality_rules.text_counts(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_binomial_tail_is_exact(spark):
    from math import comb

    cases = [(0, 50), (3, 50), (7, 400)]
    frame = spark.createDataFrame(cases, "k long, n long")
    got = {(r.k, r.n): r.p for r in frame.select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p")).collect()}
    for k, n in cases:
        assert got[k, n] == pytest.approx(sum(comb(n, j) * 0.02**j * 0.98 ** (n - j) for j in range(k + 1)))


def test_cutoffs_reject_bad_documents_and_need_enough_labels(spark):
    good, bad = [prose(k, 60) for k in range(1500)], [" ".join(w + "##" for w in prose(k, 60).split()) for k in range(200)]
    docs = documents(spark, [*good, *bad, None])
    labels = spark.createDataFrame([(k, int(k < 1500)) for k in range(1700)], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality_rules.judge(docs, labels, F.lit("all")).collect()}
    assert all(got[k] for k in range(1500)) and not any(got[k] for k in range(1500, 1701))
    few = quality_rules.judge(docs, labels.where("doc_id % 50 = 0"), F.lit(None)).collect()
    assert all(r.kept for r in few if r.doc_id < 1700)


def test_files_take_the_licence_of_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("a/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
        ("a/LICENSE-CC", "Licensed under CC BY-NC 4.0."),
        ("a/b/x.txt", "some text of the house"),
        ("a/y.txt", "text\n# This work is licensed under the GNU General Public License, version 3."),
        ("c/d/z.txt", None),
        ("top.txt", ""),
    ]
    got = {r.path: (r.licence, r.origin) for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/b/x.txt"] == ("Apache-2.0 OR CC-BY-NC-4.0", "a") and got["a/y.txt"] == ("GPL-3.0-only", "notice")
    assert got["c/d/z.txt"] == got["top.txt"] == ("MIT", "") and got["LICENSE"] == ("MIT", "notice")


def test_whole_headers_and_licence_files_are_recognised(spark):
    texts = dict(licences.licence_texts())
    header = """/* parser.c - made up for the test
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main(void) { return 0; }
"""
    bsd = "".join(f"# {line}\n" for line in texts["BSD-3-Clause"].splitlines())
    mozilla = """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/.
let x = 1;
"""
    files = [("src/parser.c", header), ("src/a.py", f"{bsd}import os\n"), ("src/b.js", mozilla), ("src/wrapped.txt", "Licensed under the\nBSD 2-Clause\nLicense"), ("none/x.txt", prose(1, 300))]
    files += [(f"{name}/LICENSE", f"Copyright (c) 2020 Some Holder\n\n{text}") for name, text in texts.items()]
    got = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    want = {"src/parser.c": "GPL-3.0-or-later", "src/a.py": "BSD-3-Clause", "src/b.js": "MPL-2.0", "src/wrapped.txt": "BSD-2-Clause", "none/x.txt": None}
    assert got == want | {f"{name}/LICENSE": name for name in texts}
