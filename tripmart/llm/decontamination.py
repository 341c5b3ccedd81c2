"""Finding benchmark items inside documents, with built-in column functions alone.

A window is a stretch of a document as long as an item. Only windows that share a shingle with
some item can be similar to it, so windows are laid where such a shingle lines up and nowhere
else; that loses none. Each window and item gets a 64-bit SimHash of its words. Fingerprints are
cut into one block more than the search radius has bits, so two fingerprints within the radius
agree in a block at least, and a join on blocks finds them all. The pairs are then compared
exactly, by the shared weight of their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import once, split_words, total, windows
from tripmart.llm.storage import stored
from tripmart.operators.joins import sized_broadcast

#: Fingerprints that differ in at most this many of 64 bits are compared.
RADIUS = 15
BLOCKS = RADIUS + 1
#: Rows of shingles or windows that may be broadcast (about 50 MB).
BROADCAST_ROWS = 1_000_000
#: The low bits of a shingle's key hold its weight.
WEIGHTS = 1024
#: A character of a script written without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def word_keys(text: Column) -> Column:
    """A key per word (letters and digits, case aside), with the word's length in its low bits.

    In scripts without spaces each character counts as a word.
    """
    text = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    key = lambda w: F.xxhash64(w).bitwiseAND(F.lit(-WEIGHTS)).bitwiseOR(F.least(F.length(w), F.lit(200)).cast("long"))
    return F.transform(split_words(F.lower(text), r"[^\p{L}\p{N}]+"), key)


def shingle_keys(words: Column, width: int) -> Column:
    """A key per run of ``width`` words, weighted by the letters in it."""

    def key(run: list[Column]) -> Column:
        letters = sum(w.bitwiseAND(F.lit(WEIGHTS - 1)) for w in run)
        return F.xxhash64(*run).bitwiseAND(F.lit(-WEIGHTS)).bitwiseOR(F.least(letters, F.lit(WEIGHTS - 1)))

    return windows(words, width, key)


def weight(shingles: Column) -> Column:
    """The summed weight of an array of shingle keys."""
    return total(F.transform(shingles, lambda s: s.bitwiseAND(F.lit(WEIGHTS - 1))))


def simhash(words: Column) -> Column:
    """The 64-bit SimHash of an array of word keys: each bit is the majority of the words' bits."""
    one = F.lit(1).cast("long")
    spread = F.transform(words, lambda w: F.xxhash64(w))

    def bits(keys: Column) -> Column:
        votes = lambda b: total(F.transform(keys, lambda k: F.getbit(k, b).cast("long")))
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(63)),
            F.lit(0).cast("long"),
            lambda found, b: F.when(2 * votes(b) > F.size(keys), found.bitwiseOR(F.call_function("shiftleft", one, b))).otherwise(found),
        )

    return once(spread, bits)


def _blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into ``BLOCKS`` parts, each marked with its place."""
    step = 64 // BLOCKS
    return F.array(*[F.shiftrightunsigned(fingerprint, k * step).bitwiseAND(F.lit(2**step - 1)) * BLOCKS + k for k in range(BLOCKS)])


def leaked_items(docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents that hold a benchmark item, or a text with ``percent`` / 100 of its weight.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. Returns a row per document and item found: ``doc_id``, ``item_id``,
    ``start_word`` (the best window's first word, from 0), ``similarity`` (weight of the shared
    shingles over the weight of all shingles of window and item). An item with fewer than
    ``width`` words is a single shingle, so only exact copies of it match. Null and empty texts
    match nothing. Repeated items are each reported. Without items or documents the result is empty.
    """
    worded = benchmark.select("item_id", word_keys(F.col("text")).alias("words"))
    items = worded.where(F.size("words") >= width)
    items = stored(
        items.select(
            "item_id", F.size("words").alias("length"), shingle_keys(F.col("words"), width).alias("item_shingles"), simhash(F.col("words")).alias("item_hash")
        ),
        "items",
    )
    known = items.select("length", F.posexplode("item_shingles").alias("place", "shingle")).distinct()
    texts = docs.select("doc_id", "text")
    held = texts.select("doc_id", F.posexplode(shingle_keys(word_keys(F.col("text")), width)).alias("at", "shingle"))
    laid = held.join(sized_broadcast(known, BROADCAST_ROWS), "shingle").select(
        "doc_id", F.struct(F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start"), "length").alias("window")
    )
    laid = stored(laid.groupBy("doc_id").agg(F.collect_set("window").alias("windows")), "windows")
    cut = texts.join(sized_broadcast(laid, BROADCAST_ROWS), "doc_id").select("doc_id", "windows", word_keys(F.col("text")).alias("words"))
    cut = cut.select(
        "doc_id",
        F.explode(
            once(
                F.col("words"),
                lambda words: F.transform(
                    "windows", lambda w: F.struct(w["start"].alias("start"), w["length"].alias("length"), F.slice(words, w["start"] + 1, w["length"]).alias("words"))
                ),
            )
        ).alias("w"),
    ).select("doc_id", "w.*")
    cut = stored(
        cut.select("doc_id", "start", "length", shingle_keys(F.col("words"), width).alias("shingles"), simhash(F.col("words")).alias("hash")), "windows"
    )
    close = (
        cut.select("doc_id", "start", "length", "hash", F.explode(_blocks(F.col("hash"))).alias("block"))
        .join(items.select("item_id", "length", "item_hash", F.explode(_blocks(F.col("item_hash"))).alias("block")), ["length", "block"])
        .where(F.bit_count(F.col("hash").bitwiseXOR(F.col("item_hash"))) <= RADIUS)
        .select("doc_id", "start", "length", "item_id")
        .distinct()
    )
    compared = close.join(cut, ["doc_id", "start", "length"]).join(items.select("item_id", "item_shingles"), "item_id")
    both = weight(F.array_intersect("shingles", "item_shingles"))
    compared = compared.select("doc_id", "item_id", "start", both.alias("both"), weight(F.array_union("shingles", "item_shingles")).alias("all"))
    best = F.max(F.struct((F.col("both") / F.col("all")).alias("similarity"), (-F.col("start")).alias("start"))).alias("best")
    found = (
        compared.where(100 * F.col("both") >= percent * F.col("all"))
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", (-F.col("best.start")).alias("start_word"), "best.similarity")
    )
    short = worded.where(F.size("words").between(1, width - 1))
    for row in short.select(F.size("words").alias("length")).distinct().collect():
        found = found.union(_copies(texts, short.where(F.size("words") == row["length"]), row["length"]))
    return found


def _copies(texts: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Exact copies of ``items`` (item_id, words) that all have ``length`` words."""
    wanted = stored(items.select("item_id", F.explode(shingle_keys(F.col("words"), length)).alias("shingle")), "short-items")
    held = texts.select("doc_id", F.posexplode(shingle_keys(word_keys(F.col("text")), length)).alias("at", "shingle"))
    first = held.join(sized_broadcast(wanted, BROADCAST_ROWS), "shingle").groupBy("doc_id", "item_id").agg(F.min("at").alias("start_word"))
    return first.select("doc_id", "item_id", "start_word", F.lit(1.0).alias("similarity"))
