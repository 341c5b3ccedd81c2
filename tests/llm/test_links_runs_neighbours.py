"""Token alignment, run detection and neighbour search against plain Python; all rows are made up."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import graph_search, periodic_runs, queries, token_alignment
from tripmart.llm.storage import stored

TEXTS = [
    None, "", " ", "\n", "one", "One two  three", "\nfirst line\nsecond,  line \n\n end ", "naïve café 日本語 テキスト", "a▁b", "<|endoftext|> </s>",
    "x y　z ", "tab\tand\r\nreturn", "supercalifragilistic " * 300, "don't we'll 12345 67.8%", "same words here", "same words here", "\0 zero",
]


def plain_alignment(texts):
    """What the alignment returns, from whole texts and without any shortcut."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f:
        a_bytes = {i: token for token, i in token_alignment.byte_level_vocabulary(f.read()).items()}
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    cut, links = [], collections.Counter()
    for text in texts:
        sides = [[(i, a_bytes[i]) for i in a.encode(" " + text, add_special_tokens=False).ids], [(i, b_bytes(i)) for i in b.encode(text)]] if text else [[], []]
        if any(b"".join(t for _, t in side) != (" " + (text or "")).encode() for side in sides):
            cut.append(([], []))
            continue
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in sides]
        groups, last = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            places = [e.index(end) + 1 for e in ends]
            groups.append([[i for i, _ in side[x:y]] for side, x, y in zip(sides, last, places, strict=True)])
            last = places
        cut.append((sides, groups))
        links.update((x[-1], y[-1]) for x, y in groups)
    most = collections.Counter()
    for (_, y), n in links.items():
        most[y] = max(most[y], n)
    rows = []
    for sides, groups in cut:
        counts = [(links[x[-1], y[-1]], most[y[-1]]) for x, y in groups]
        written = ";".join("|".join(",".join(map(str, half)) for half in group) for group in groups)
        sizes = [len(side) for side in sides] or [0, 0]
        rows.append((*sizes, len(groups), len(groups), sum(n == m for n, m in counts), sum(n for n, _ in counts), written))
    return rows


@pytest.mark.parametrize("frequent_pairs", [0, 3, 1000])
def test_links_equal_plain_alignment(spark, frequent_pairs):
    own = random.Random(1)
    texts = TEXTS + [" ".join(own.choice(["unterschied", "the", "Straße", "qzx7", "naïve,", "end.\nNext"]) for _ in range(60)) for _ in range(12)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, n_a string, a int").repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = token_alignment.Tokenizers(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    aligned = stored(token_alignment.token_groups(docs, tokenizers), "test-groups")
    got = token_alignment.link_counts(aligned, tokenizers, frequent_pairs).orderBy("doc_id").collect()
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in got] == plain_alignment(texts)


def test_links_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = token_alignment.Tokenizers(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert token_alignment.link_counts(stored(token_alignment.token_groups(docs, tokenizers), "test-groups"), tokenizers).count() == 0


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        low = 0
        while low + period < len(words):
            high = low
            while high + period < len(words) and words[high] == words[high + period]:
                high += 1
            if high + period - low >= max(24, 3 * period):
                found.setdefault((low, high + period - low), period)
            low = high + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_plain_search(spark):
    own = random.Random(2)
    texts = [None, "", " \n ", "a " * 23, "a " * 24, "A a " * 12, "word\x0bword word " * 30, "x y z " * 4000]
    for _ in range(300):
        words = [f"w{own.randrange(own.choice([2, 5, 500]))}" for _ in range(own.choice([10, 60, 400]))]
        for _ in range(own.randrange(3)):
            low, size = own.randrange(len(words)), 1 + own.randrange(len(words) // 3)
            repeated = words[low : low + size] * own.randrange(2, 7)
            words[low : low + size] = repeated[: len(repeated) - own.randrange(size)]
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, runs string, start int").repartition(3)
    got = periodic_runs.collapse_runs(docs).orderBy("doc_id").collect()
    digests = queries.repeated_stretches(docs).orderBy("doc_id").collect()
    assert sum(bool(r.runs) for r in got) > 50
    for text, row, digest in zip(texts, got, digests, strict=True):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        assert list(map(tuple, row.runs)) == runs and row.start == 1
        assert row.text == (None if text is None else kept.decode())
        start, length, period = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (digest.n_runs, digest.start, digest["length"], digest.period) == (len(runs), start, length, period)
        assert digest.exponent_milli == (1000 * length // period if runs else None)
        assert digest.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def exact_neighbours(rows, query, k):
    own = dict(rows)[query]
    far = sorted((float(np.sqrt(((np.array(v) - own) ** 2).sum())), i) for i, v in rows if i != query)
    return far[:k]


def test_neighbours_equal_brute_force_nearly_always(spark):
    own = np.random.default_rng(3)
    centres = own.normal(size=(12, 16))
    rows = [(k, (centres[k % 12] + own.normal(size=16) * 0.5).astype(np.float32).tolist()) for k in range(3000)]
    rows += [(3000 + k, rows[0][1]) for k in range(600)]  # a large group of equal vectors
    bad = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [float("inf")] + [1.0] * 15), (9004, [None] + [1.0] * 15), (9005, [])]
    other_length = [(9100, [1.0, 2.0]), (9110, [2.0, 2.0])]
    table = spark.createDataFrame([(*r, 5, "x") for r in rows + bad + other_length], "vec_id long, embedding array<float>, rank int, part string").repartition(4)
    got = collections.defaultdict(list)
    found = graph_search.nearest(table, table.where("vec_id % 50 = 0"), k=10, shard_size=700)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    assert got.pop(9100) == [(1.0, 9110)]
    hits = 0
    for query in range(0, 3600, 50):
        true = exact_neighbours(rows, query, 10)
        assert len(got[query]) == 10 and got[query] == sorted(got[query])
        hits += len({i for _, i in true} & {i for _, i in got.pop(query)})
    assert hits >= 0.95 * 720 and not got
    assert graph_search.nearest(table.limit(0), table, k=10).count() == graph_search.nearest(table, table.limit(0)).count() == 0


def test_few_vectors_are_all_returned(spark):
    table = spark.createDataFrame([(k, [float(k), 1.0]) for k in (4, 2, 9)], "vec_id long, embedding array<double>")
    got = graph_search.nearest(table, table.where(F.col("vec_id") == 4)).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 2, 2.0), (2, 9, 5.0)]
