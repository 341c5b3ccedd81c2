"""All stages of the corpus pipeline over a small made-up corpus."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer

WORDS = [a + b for a in "ba de fi go ku la mo ne pi ru".split() for b in "n s t la mi ro".split()]


def prose(seed: int, n: int) -> str:
    own = random.Random(seed)
    return " ".join(own.choice(WORDS) for _ in range(n))


def test_each_stage_removes_what_it_should(spark, scratch):
    item, notice, base = prose(1, 30), prose(2, 12), prose(3, 90)
    texts = {
        1: base,
        2: base + " once",  # nearly the first text
        3: "12 34 !",  # no letter
        4: prose(4, 60) + " " + item + " " + prose(5, 60),  # holds a benchmark item
        5: prose(6, 50) + "\n" + notice,
        6: prose(7, 50) + "\n" + notice + "\n" + prose(8, 20),  # loses the notice
        7: None,
        8: prose(9, 5000),
    }
    rows = [(k, t, "en", "made-up", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {1: texts[1], 5: texts[5], 6: texts[6].replace(notice + "\n", ""), 8: texts[8]}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {k: [] for k in kept}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for k, t in kept.items()}
    places: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 2048 and len(places) == -(-sum(places.values()) // 2048)
