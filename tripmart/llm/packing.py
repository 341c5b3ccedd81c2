"""Packing tokenized documents into training sequences of fixed capacity.

Every partition first packs its own pieces by best fit. Sequences that come out nearly full are
final. The others travel on as single items: they are merged over fewer and fewer tasks, each
round packing them by best fit again, until one task (or, for very many, tasks of bounded size)
has seen them together.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.storage import stored
from tripmart.llm.workers import kept, release

#: Word encodings that a Python worker remembers (about 60 MB).
REMEMBERED_WORDS = 300_000
#: Documents tokenized at a time.
TEXTS_AT_ONCE = 500
#: Marks behind a word that are encoded apart from it.
MARKS = b".,!?;:"
#: Items that one task packs together, and the bytes they may take with all their columns.
ITEMS_PER_TASK = 200_000
PART_BYTES = 32 << 20
#: Tasks whose underfull sequences meet in one task of the next round.
FAN_IN = 8


def _forget_latest(words: dict[bytes, bytes]) -> None:
    """Drop the youngest quarter: the words met first are mostly the frequent ones."""
    while len(words) > REMEMBERED_WORDS * 3 // 4:
        words.popitem()


def word_encoder(tokenizer: Tokenizer) -> Callable[[str | None], bytes]:
    """A function giving a text's token ids as little-endian unsigned 32-bit numbers.

    For tokenizers that drop white space, whose ids of a text are those of its words in turn;
    each distinct word is then encoded once. If the tokenizer also folds case and cuts letters
    from the marks behind them, as a first word shows, those two parts are encoded apart, so
    that a word costs no more for standing before a comma or at the start of a sentence.
    """
    known: dict[bytes, bytes] = {}
    parts: dict[bytes, bytes] = {}
    model = tokenizer.model

    def pack_ids(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def encode_whole(words: list[bytes]) -> list[bytes]:
        strings = [w.decode("utf-8", "replace") for w in words]
        return [pack_ids(found.ids) for found in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def encode_letters(word: bytes) -> bytes:
        return pack_ids([token.id for token in model.tokenize(word.decode())])

    apart = encode_letters(b"probe") + encode_whole([b".,"])[0] == encode_whole([b"Probe.,"])[0]

    def learn(words: list[bytes]) -> None:
        cut, whole, rare = [], [], set()
        for word in words:
            stem = word.rstrip(MARKS)
            if apart and (stem.isalpha() or (not stem.isascii() and stem.decode("utf-8", "replace").isalpha())):
                stem, marks = stem.lower(), word[len(stem) :]
                cut.append((word, stem, marks))
                if stem not in parts:
                    if stem.isascii():
                        parts[stem] = encode_letters(stem)
                    else:
                        rare.add(stem)
                if marks not in parts:
                    rare.add(marks)
            else:
                whole.append(word)
        parts.update(zip(rare, encode_whole(list(rare)), strict=True))
        known.update((word, parts[stem] + parts[marks]) for word, stem, marks in cut)
        known.update(zip(whole, encode_whole(whole), strict=True))

    def encode(text: str | None) -> bytes:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        missing = [w for w in set(words) if w not in known]
        if missing:
            if len(known) + len(missing) > REMEMBERED_WORDS:
                _forget_latest(known)
                missing = [w for w in set(words) if w not in known]
            if len(parts) > REMEMBERED_WORDS:
                _forget_latest(parts)
            learn(missing)
        return b"".join(map(known.__getitem__, words))

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of each document with ``end_id`` behind them, cut only if over ``capacity``.

    ``docs`` needs ``doc_id`` and ``text`` (null: empty). Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers). The tokenizer must drop white space. Its file is
    read here and sent to the workers, so they need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    last = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        encode = kept(("word encoder", hash(model.value)), lambda: word_encoder(Tokenizer.from_str(model.value)))
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            # Only these few texts become Python strings at once; the batch itself may hold many megabytes.
            for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = []
                part = batch.slice(low, TEXTS_AT_ONCE)
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = encode(text) + last
                    rows += [
                        (doc_id, k, at // 4, len(ids[at : at + step]) // 4, ids[at : at + step])
                        for k, at in enumerate(range(0, len(ids), step))
                    ]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(columns, schema, strict=True)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: per item the bin it goes to (from 0) and its offset there.

    Each item, longest first, goes to the open bin it fills most; ties go to the bin last used.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when a bin has room for exactly r more
    opened = 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, opened
            opened += 1
        bins[i], offsets[i] = target, capacity - room
        room -= length
        if room:
            by_room[room].append(target)
            rooms |= 1 << room
    return bins, offsets


def pack(items: DataFrame, capacity: int = 2048, slack: int = 8) -> DataFrame:
    """Place ``items`` (any columns, with a ``length`` from 1 to ``capacity``) in few sequences.

    Returns the items with ``sequence_id`` (any numbers) and ``offset`` (place in the sequence,
    from 0 without gaps); columns of these names are replaced. A sequence with at most ``slack``
    free places is final; the others are merged further. An empty table gives an empty result.
    Store items that Python code makes before packing them, so that no core runs both at once.
    """
    items = items.drop("sequence_id", "offset", "fill")

    def pack_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()  # the tokenizer and its remembered words are of no more use
        first = TaskContext.get().partitionId() << 36
        for part in _parts(batches):
            lengths = np.concatenate([batch.column("length").to_numpy(zero_copy_only=False) for batch in part]).astype(np.int64)
            bins, offsets = best_fit(lengths, capacity)
            fill = np.bincount(bins, lengths).astype(np.int64)
            at = 0
            for batch in part:  # the other columns pass through untouched
                own = slice(at, at + batch.num_rows)
                added = [pa.array(values) for values in (first + bins[own], offsets[own], fill[bins[own]])]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "sequence_id", "offset", "fill"])
                at = own.stop
            first += len(fill)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema.fields)
    packed = stored(items.mapInArrow(pack_part, f"{columns}, sequence_id long, offset long, fill long"), "packed")

    def merge_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _joined(batches):
            part = part.sort_values("bin", ignore_index=True)
            bins, offsets = best_fit(part["fill"].to_numpy(), capacity)
            names = np.zeros(len(part), np.int64)
            names[bins[offsets == 0]] = part["bin"].to_numpy()[offsets == 0]
            fill = np.bincount(bins, part["fill"]).astype(np.int64)
            yield pd.DataFrame({"bin": part["bin"], "into": names[bins], "shift": offsets, "fill": fill[bins]})

    underfull = F.col("fill") < capacity - slack
    loose = packed.where((F.col("offset") == 0) & underfull).select(F.col("sequence_id").alias("bin"), "fill")
    moves = loose.select("bin", F.col("bin").alias("into"), F.lit(0).cast("long").alias("shift"))
    tasks = packed.rdd.getNumPartitions()
    while True:
        count = loose.count()
        fewest = max(1, -(-count // ITEMS_PER_TASK))
        tasks = max(fewest, tasks // FAN_IN)
        merged = stored(loose.repartition(tasks, "bin").mapInPandas(merge_part, "bin long, into long, shift long, fill long"), "merged")
        step = merged.select(F.col("bin").alias("into"), F.col("into").alias("last"), F.col("shift").alias("more"))
        moves = stored(
            moves.join(step, "into", "left").select(
                "bin", F.coalesce("last", "into").alias("into"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")
            ),
            "moves",
        )
        loose = merged.where((F.col("shift") == 0) & underfull).select("bin", "fill")
        if tasks == fewest:
            break
    moves = moves.withColumnRenamed("bin", "sequence_id")
    return packed.join(moves, "sequence_id", "left").select(
        *items.columns,
        F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """``batches`` in groups of about ``ITEMS_PER_TASK`` rows or ``PART_BYTES``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= ITEMS_PER_TASK or sum(b.nbytes for b in held) >= PART_BYTES:
            yield held
            held = []
    if held:
        yield held


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in parts of about ``ITEMS_PER_TASK``."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ITEMS_PER_TASK:
            yield pd.concat(held, ignore_index=True)
            held = []
    if sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)
