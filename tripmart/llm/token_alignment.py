"""Aligning the tokens of two tokenizers over the same texts, and counting which ids go together.

The byte offsets where both tokenizers end a token cut a text into groups. Most groups hold one
token of each side with the same bytes. For them an array maps each id of the first vocabulary to
the id of the second with the same bytes, and their counts over all texts are one vector as long
as the vocabulary. Only the last tokens of the other groups are counted as pairs by a shuffle.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import stored
from tripmart.llm.workers import kept

#: How a byte-level tokenizer of this kind cuts a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Where a text is cut into chunks: at a single space or line end between two other characters.
CHUNK_ENDS = re.compile(r" (?=\S)(?<=\S )|(?=\n\S)(?<=\S)")
#: Chunks whose alignment a Python worker remembers (about 110 MB).
REMEMBERED_CHUNKS = 250_000
#: Chunks aligned at once.
CHUNKS_PER_BLOCK = 10_000
#: Pairs counted in one array before they are passed on.
PAIRS_PER_PART = 1_000_000

SPACE_MARK = "▁"
GROUPS_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, same binary, other binary"


def byte_level_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """The ids of a byte-level BPE tokenizer by the bytes they stand for, without special tokens.

    Such files write printable bytes as themselves and the others as characters from U+0100 on.
    """
    described = json.loads(tokenizer_json)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {token["content"] for token in described.get("added_tokens", [])}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if token not in special}


class Aligner:
    """Aligns texts chunk by chunk and remembers the chunks.

    Neither tokenizer ever joins a character with a single space or line end behind it, so the
    tokens of a text are those of its chunks in turn.
    """

    def __init__(self, byte_level_json: str, piece_model: bytes):
        ranks = byte_level_vocabulary(byte_level_json)
        self.a = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}|\n", piece) for piece in pieces):
            raise ValueError("the piece vocabulary joins characters with a space or line end behind them")
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE_MARK, " ").encode() for i, piece in enumerate(pieces)
        ]
        self.a_sizes = np.array(list(map(len, self.a_bytes)))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.same = same_bytes(self.a_bytes, self.b_bytes)
        self.kind = id_type(len(self.a_bytes), len(self.b_bytes))
        self.known: dict[str | tuple[str], tuple | None] = {}
        self.older: dict[str | tuple[str], tuple | None] = {}
        a_ids, b_ids = range(len(self.a_bytes)), range(len(self.b_bytes))
        #: How ids are written: of each side, inside a group's half and at its end.
        self.names = [f"{i}{end}" for ids, ends in ((a_ids, ",|"), (b_ids, ",;")) for end in ends for i in ids]

    def align(self, texts: Iterable[str | None]) -> list[tuple | None]:
        """For each text (n_a, n_b, n_groups, groups, same, other) of " " + text, or None if it has no tokens."""
        cut: list[list] = [CHUNK_ENDS.split(text) if text else [] for text in texts]
        for chunks in cut:
            if chunks and chunks[0][0] == "\n":  # behind the added space, unlike other chunks with a line end first
                chunks[0] = (chunks[0],)
        self._learn({chunk for chunks in cut for chunk in chunks})
        return [self._joined(chunks) if chunks else None for chunks in cut]

    def _joined(self, chunks: list) -> tuple | None:
        found = list(map(self.known.__getitem__, chunks))
        if None in found:
            return None
        groups, n_a, n_b, n_groups, same, other = zip(*found, strict=True)
        return sum(n_a), sum(n_b), sum(n_groups), "".join(groups)[:-1], b"".join(same), b"".join(other)

    def _learn(self, chunks: set) -> None:
        if len(self.known) + sum(c not in self.known for c in chunks) > REMEMBERED_CHUNKS // 2:
            self.known, self.older = {}, self.known  # chunks seen again are taken back from the older half
        new = [c for c in chunks if c not in self.known]
        self.known.update((c, self.older[c]) for c in new if c in self.older)
        missing = [c for c in new if c not in self.older]
        # White space at the end of a text would join the chunk behind it.
        plain = [c for c in missing if type(c) is str and not c[-1].isspace()]
        for low in range(0, len(plain), CHUNKS_PER_BLOCK):
            self._learn_block(plain[low : low + CHUNKS_PER_BLOCK])
        for chunk in missing:
            if type(chunk) is tuple or chunk[-1].isspace():
                self._learn_block([chunk])

    def _learn_block(self, chunks: list) -> None:
        """Align ``chunks`` as one text. If the sides' bytes differ, find the chunk that causes it."""
        parts = [" " + c[0] if type(c) is tuple else c if c[0] == "\n" else " " + c for c in chunks]
        # A first word takes the space that the piece tokenizer adds, whatever the first chunk is.
        lead = [" x"] if parts[0][0] == "\n" else []
        text = "".join([*lead, *parts])
        data = text.encode("utf-8", "surrogatepass")
        a, b = np.array(self.a.encode_ordinary(text)), np.array(self.b.encode(text[1:]))
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            if len(chunks) == 1:
                self.known[chunks[0]] = None
            else:
                self._learn_block(chunks[: len(chunks) // 2])
                self._learn_block(chunks[len(chunks) // 2 :])
            return
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        alone = (np.diff(a_last, prepend=-1) == 1) & (np.diff(b_last, prepend=-1) == 1) & (self.same[a[a_last]] == b[b_last])
        sizes = [len(part.encode("utf-8", "surrogatepass")) for part in [*lead, *parts]]
        cuts = np.r_[0, np.searchsorted(ends, np.cumsum(sizes)) + 1][len(lead) :]
        pairs = np.stack([a[a_last], b[b_last]], 1).astype(self.kind)
        same, other = pairs[alone, 0].tobytes(), pairs[~alone].tobytes()
        same_cuts = np.r_[0, np.cumsum(alone)][cuts] * self.kind.itemsize
        other_cuts = 2 * self.kind.itemsize * cuts - 2 * same_cuts
        # Each group's ids in writing order: those of the first side, then those of the second.
        a_codes, b_codes = a.copy(), b + 2 * len(self.a_bytes)
        a_codes[a_last] += len(self.a_bytes)
        b_codes[b_last] += len(self.b_bytes)
        group = np.r_[2 * np.searchsorted(a_last, np.arange(len(a))), 2 * np.searchsorted(b_last, np.arange(len(b))) + 1]
        written = list(map(self.names.__getitem__, np.r_[a_codes, b_codes][np.argsort(group, kind="stable")].tolist()))
        a_cuts, b_cuts = np.r_[0, a_last + 1][cuts], np.r_[0, b_last + 1][cuts]
        bounds = np.stack([a_cuts, b_cuts, cuts, same_cuts, other_cuts], 1).tolist()
        for chunk, (a0, b0, g0, s0, o0), (a1, b1, g1, s1, o1) in zip(chunks, bounds[:-1], bounds[1:], strict=True):
            self.known[chunk] = "".join(written[a0 + b0 : a1 + b1]), a1 - a0, b1 - b0, g1 - g0, same[s0:s1], other[o0:o1]


def same_bytes(a_bytes: list[bytes], b_bytes: list[bytes]) -> np.ndarray:
    """For each id of the first vocabulary the id of the second with the same bytes, or -1.

    If several have them, the highest counts: single bytes stand before written pieces.
    """
    ids = {token: i for i, token in enumerate(b_bytes)}
    return np.array([ids.get(token, -1) for token in a_bytes])


def id_type(*sizes: int) -> np.dtype:
    """The smallest type for the ids of vocabularies of these ``sizes``."""
    return np.dtype("<u2" if max(sizes) <= 1 << 16 else "<u4")


class Tokenizers:
    """The files of both tokenizers, read once here and sent to the workers."""

    def __init__(self, docs: DataFrame, byte_level_file: str, piece_file: str):
        with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
            self.files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def aligner(self) -> Aligner:
        """The aligner of this Python worker, made at its first use."""
        return kept(("aligner", hash(self.files.value)), lambda: Aligner(*self.files.value))


def token_groups(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """The aligned tokens of every document of ``docs`` (``doc_id``, ``text``), special tokens as plain text.

    Both sides encode the text behind one space. Returns ``doc_id``, the tokens of each side
    (``n_a``, ``n_b``), ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``), and in binary the ids of
    the groups of one token with the same bytes (``same``) and the last two ids of each other group
    (``other``). A null or empty text, and one whose bytes a side does not give back, has no
    tokens: zeros and empty values. An empty table gives an empty result.
    """
    none = (0, 0, 0, "", b"", b"")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = tokenizers.aligner()
        columns = ["doc_id", "n_a", "n_b", "n_groups", "groups", "same", "other"]
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.iloc[low : low + 1000]
                rows = [(doc_id, *(found or none)) for doc_id, found in zip(part["doc_id"], aligner.align(part["text"]), strict=True)]
                yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(align, GROUPS_SCHEMA)


def _ids(column: Iterable[bytes], kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).astype(np.int64)


def _pair_keys(column: Iterable[bytes], kind: np.dtype) -> np.ndarray:
    pairs = _ids(column, kind).reshape(-1, 2)
    return pairs[:, 0] << 32 | pairs[:, 1]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of ``sizes`` neighbouring ``values``."""
    totals = np.r_[0, np.cumsum(values)]
    ends = np.cumsum(sizes)
    return totals[ends] - totals[ends - sizes]


def count_pairs(aligned: DataFrame, tokenizers: Tokenizers) -> tuple[np.ndarray, DataFrame]:
    """How often ids are linked over all of ``aligned``.

    Gives a vector with the count of each first id and the second id of the same bytes, and a
    stored table of all other pairs: ``a``, ``b``, ``n``.
    """

    def count_same(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = tokenizers.aligner()
        counts = np.zeros(len(aligner.same), np.int64)
        for batch in batches:
            counts += np.bincount(_ids(batch["same"], aligner.kind), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"a": used, "n": counts[used]})

    def count_other(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind = tokenizers.aligner().kind
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new, n = np.unique(_pair_keys(batch["other"], kind), return_counts=True)
            keys, place = np.unique(np.r_[keys, new], return_inverse=True)
            counts = np.bincount(place, np.r_[counts, n], len(keys)).astype(np.int64)
            if len(keys) > PAIRS_PER_PART:
                yield pd.DataFrame({"a": keys >> 32, "b": keys & 0xFFFFFFFF, "n": counts})
                keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        yield pd.DataFrame({"a": keys >> 32, "b": keys & 0xFFFFFFFF, "n": counts})

    # At most one row per id of the first vocabulary.
    same = aligned.select("same").mapInPandas(count_same, "a int, n long").groupBy("a").agg(F.sum("n").alias("n")).toPandas()
    vector = np.zeros(len(tokenizers.aligner().same), np.int64)
    vector[same["a"]] = same["n"]
    other = aligned.select("other").mapInPandas(count_other, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return vector, stored(other, "linked-pairs")


def link_counts(aligned: DataFrame, tokenizers: Tokenizers, frequent_pairs: int = 200_000) -> DataFrame:
    """What the links of each document count over all documents.

    ``aligned`` is a stored result of ``token_groups``. A link joins the last tokens of a group;
    its count is how many links of the whole table join the same two ids. Returns all columns of
    ``aligned`` but the binary ones, with ``n_links``, ``n_best`` (links whose count no other pair
    with the same second id exceeds) and ``count_sum`` (over all links).

    The counts of the ``frequent_pairs`` most frequent pairs are sent to every worker (5 MB) and
    looked up there. All other pairs are joined by a shuffle; as each is rare, none is a hot key.
    """
    vector, pairs = count_pairs(aligned, tokenizers)
    aligner = tokenizers.aligner()
    best = np.zeros(len(aligner.b_bytes), np.int64)
    # At most one row per id of the second vocabulary.
    tops = pairs.groupBy("b").agg(F.max("n").alias("n")).toPandas()
    best[tops["b"]] = tops["n"]
    known = aligner.same >= 0
    np.maximum.at(best, aligner.same[known], vector[known])
    top = pairs.orderBy(F.desc("n"), "a", "b").limit(frequent_pairs).toPandas()
    keys = top["a"].to_numpy(np.int64) << 32 | top["b"].to_numpy(np.int64)
    order = np.argsort(keys)
    shared = aligned.sparkSession.sparkContext.broadcast((vector, best, keys[order], top["n"].to_numpy(np.int64)[order]))
    columns = [c for c in aligned.columns if c not in ("same", "other", "n_links", "n_best", "count_sum")]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = tokenizers.aligner()
        vector, best, keys, counts = shared.value
        is_best = (aligner.same >= 0) & (vector == best[aligner.same])
        for batch in batches:
            ids = _ids(batch["same"], aligner.kind)
            sizes = batch["same"].map(len).to_numpy(np.int64) // aligner.kind.itemsize
            n_best, count_sum = _sums(is_best[ids], sizes), _sums(vector[ids], sizes)
            wanted = _pair_keys(batch["other"], aligner.kind)
            sizes = batch["other"].map(len).to_numpy(np.int64) // (2 * aligner.kind.itemsize)
            place = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
            found = keys[place] == wanted if len(keys) else np.zeros(len(wanted), bool)
            n = np.where(found, counts[place] if len(keys) else 0, 0)
            n_best += _sums(found & (n == best[wanted & 0xFFFFFFFF]), sizes)
            count_sum += _sums(n, sizes)
            row = np.repeat(np.arange(len(batch)), sizes)[~found]
            rest = wanted[~found].astype("<i8")
            cuts = np.searchsorted(row, np.arange(len(batch) + 1))
            rare = [rest[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield batch[columns].assign(n_best=n_best, count_sum=count_sum, rare=rare)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*columns).schema.fields)
    counted = stored(aligned.mapInPandas(look_up, f"{schema}, n_best long, count_sum long, rare binary"), "link-counts")

    def rare_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.iloc[low : low + 500]
                row = np.repeat(part["doc_id"].to_numpy(), part["rare"].map(len) // 8)
                pair = np.frombuffer(b"".join(part["rare"]), "<i8")
                yield pd.DataFrame({"doc_id": row, "a": pair >> 32, "b": pair & 0xFFFFFFFF})

    best_of = shared_best(aligned, best)
    rare = counted.where(F.length("rare") > 0).select("doc_id", "rare").mapInPandas(rare_pairs, "doc_id long, a int, b int")
    rare = rare.groupBy("doc_id", "a", "b").agg(F.count(F.lit(1)).alias("links"))
    rare = rare.join(pairs, ["a", "b"]).join(F.broadcast(best_of), "b")
    rare = rare.groupBy("doc_id").agg(
        F.sum(F.when(F.col("n") == F.col("most"), F.col("links"))).alias("rare_best"), F.sum(F.col("links") * F.col("n")).alias("rare_sum")
    )
    none = F.lit(0).cast("long")
    return counted.drop("rare").join(rare, "doc_id", "left").select(
        *columns,
        F.col("n_groups").alias("n_links"),
        (F.col("n_best") + F.coalesce("rare_best", none)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", none)).alias("count_sum"),
    )


def shared_best(aligned: DataFrame, best: np.ndarray) -> DataFrame:
    """The highest count of each second id that has one, as a table no longer than the vocabulary."""
    used = np.flatnonzero(best)
    return aligned.sparkSession.createDataFrame(pd.DataFrame({"b": used, "most": best[used]}), "b int, most long")
