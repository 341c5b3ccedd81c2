"""Near-duplicate documents by one-permutation MinHash.

Each distinct shingle set gets one signature from a single hash of its shingles: the hash range
is cut into bins, each bin keeps its smallest hash, and an empty bin borrows from a bin that its
own fixed random order of all bins reaches first (optimal densification). Rows of the signature
form bands; sets that agree in a whole band share a bucket. A bucket proposes a star, one centre
against every other member, so its pairs grow with its size and not with the square. Proposed
pairs are confirmed on the full shingle sets and joined into components.

A star can miss a pair whose two members both differ from the centre. So after two turns of stars,
which join most of each large group, the documents of buckets that still span several components
are compared exactly: sorted from rare to common shingles, two similar sets share one near their
start, so a join on those finds every similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.storage import stored
from tripmart.llm.words import mix, shingle_sets
from tripmart.operators.joins import sized_broadcast

#: Two sets at a similarity of 0.8 share at least one of 32 bands of 5 rows in all but 3 of a million cases.
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
#: Bands of the first turn. They join most of each large group, so the turn over all bands compares few documents.
FIRST_BANDS = 4
#: Documents per part of a shingle's list in the exact join, so that no task gets a common shingle whole.
PART = 500
#: Ids of documents to compare that may be broadcast (16 MB); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

_EDGES = (np.arange(BINS, dtype=object) * 2**64 // BINS).astype(np.uint64)
_LENDER = mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS)  # row: the order in which an empty bin asks
_BAND = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a sorted, non-empty set of shingle hashes."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.r_[first[1:], len(shingles)] > first
    out = shingles[np.minimum(first, len(shingles) - 1)]
    if not filled.all():
        lenders = np.flatnonzero(filled)
        empty = np.flatnonzero(~filled)
        out[empty] = out[lenders[_LENDER[np.ix_(empty, lenders)].argmin(axis=1)]]
    return out


def buckets(shingles: np.ndarray) -> np.ndarray:
    """The bucket of each band of a set's signature."""
    rows = signature(shingles).reshape(BANDS, ROWS)
    key = _BAND
    for k in range(ROWS):
        key = mix(key ^ rows[:, k])
    return key.view(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document: its set's size, a 128-bit fingerprint of the set, and its buckets.

    ``docs`` has ``doc_id`` and ``text``. A document without words has size 0 and no bucket.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch["text"].tolist(), width):
                one, two = np.bitwise_xor.reduce(mix(shingles)), np.add.reduce(shingles)
                rows.append((len(shingles), one.view(np.int64), two.view(np.int64), buckets(shingles) if len(shingles) else []))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "buckets"])
            yield out.assign(doc_id=batch["doc_id"].values)[["doc_id", *out.columns]]

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>"
    )


def shingle_table(docs: DataFrame, width: int) -> DataFrame:
    """Per document its full shingle set, as (doc_id, shingles)."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch["text"].tolist(), width)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].values, "shingles": found})

    return docs.select("doc_id", "text").mapInPandas(sets, "doc_id long, shingles array<long>")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs a unique, non-null integer ``doc_id`` and a ``text``; other columns are
    ignored. Returns per document ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (smallest doc_id reachable over similar pairs, itself included) and ``kept`` (true for that
    smallest one). Words are compared without regard to the case of A-Z; a text with fewer than
    ``width`` words counts as one shingle. Null texts and texts without words have an empty set
    and stand alone. Equal sets are grouped before any comparison, so thousands of exact copies
    cost one. An empty table gives an empty result.
    """
    sketched = stored(sketches(docs, width), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    copies = sketched.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first_id"))
    members = stored(
        sketched.select("doc_id", *same_set).join(copies, same_set, "left")
        .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")),
        "copies",
    )
    firsts = members.where("doc_id = first_id").select("doc_id")
    placed = stored(
        sketched.join(firsts, "doc_id", "left_semi").select("doc_id", F.posexplode("buckets").alias("band", "bucket")), "buckets"
    )

    groups = firsts.select("doc_id", F.col("doc_id").alias("component")).limit(0)
    for turn, bands in enumerate((FIRST_BANDS, BANDS)):
        pairs = stored(star_pairs(placed.where(F.col("band") < bands), groups, turn), "pairs")
        groups = _linked(groups, confirmed(shingle_table(_among(docs, pairs), width), pairs, percent))
        # Components only grow, so a bucket inside one component has nothing left to compare.
        spans = _with_components(placed, groups).groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        placed = stored(placed.join(spans.where("low != high"), "bucket", "left_semi"), "open")
    rest = placed.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))
    sets = stored(shingle_table(_among(docs, rest), width), "sets")
    groups = _linked(groups, confirmed(sets, stored(similar_pairs(sets, groups, percent), "pairs"), percent))
    grouped = members.join(groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    component = F.coalesce("component", "first_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _linked(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after the components at both ends of each link were joined."""
    links = stored(_between_groups(links, groups), "links")
    return groups if links.isEmpty() else stored(_merged(groups, connected_components(links)), "groups")


def _between_groups(links: DataFrame, groups: DataFrame) -> DataFrame:
    """``links`` with each end replaced by its component, so later rounds join few nodes."""
    for end in ("src", "dst"):
        names = groups.select(F.col("doc_id").alias(end), "component")
        links = links.join(names, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    return links.select("src", "dst").distinct()


def _merged(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """``groups`` after its components were joined as ``joined`` (node, component) says."""
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("into"))
    moved = groups.join(joined, "component", "left").select("doc_id", F.coalesce("into", "component").alias("component"))
    # A component's name is one of its documents, and a document without links names itself.
    fresh = joined.select(F.col("component").alias("doc_id"), F.col("into").alias("component"))
    return moved.union(fresh.join(groups, "doc_id", "left_anti"))


def _with_components(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """``placed`` as (bucket, doc_id, component); a document without links is its own component."""
    component = F.coalesce("component", "doc_id").alias("component")
    return placed.join(sized_broadcast(groups, BROADCAST_IDS), "doc_id", "left").select("bucket", "doc_id", component)


def star_pairs(placed: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each bucket's centre with its members from other components.

    ``placed`` has ``bucket`` and ``doc_id``, and ``groups`` the component of each document that
    has links. In the first turn one random order of the documents serves all buckets, so a
    document meets few distinct centres; later turns draw one order per bucket.
    """
    members = _with_components(placed, groups)
    rank = F.xxhash64("doc_id", *([F.lit(turn), "bucket"] if turn else []))
    first = F.min(F.struct(rank.alias("rank"), F.col("doc_id").alias("id"), F.col("component").alias("of"))).alias("centre")
    spans = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), first)
    centres = stored(spans.where("low != high").select(F.col("bucket").alias("at"), "centre"), "centres")
    strangers = (F.col("bucket") == F.col("at")) & (F.col("component") != F.col("centre.of"))
    pairs = members.join(sized_broadcast(centres, BROADCAST_IDS), strangers)
    return pairs.select(F.least("doc_id", "centre.id").alias("a"), F.greatest("doc_id", "centre.id").alias("b")).distinct()


def similar_pairs(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) from different components, among them all that are similar enough.

    ``sets`` has ``doc_id`` and ``shingles``. With each set in one order from rare to common
    shingles, let ``left`` count the shingles from the first shared one on. Two sets of sizes m and
    n then share at most the smaller ``left``, and need percent * (m + n) / (100 + percent). That
    bounds how far from the start the shared shingle lies, most tightly in the smaller set.
    """
    terms = stored(sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")), "terms")
    shared = stored(terms.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1"), "shared")
    ranked = terms.join(sized_broadcast(shared, BROADCAST_IDS), "shingle", "left")
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.coalesce("held", F.lit(1)), "shingle"))
    starts = ranked.withColumn("left", F.col("size") - place + 1).where(F.col("held").isNotNull() & (100 * F.col("left") >= percent * F.col("size")))
    own = groups.select("doc_id", "component")
    starts = starts.join(sized_broadcast(own, BROADCAST_IDS), "doc_id", "left")
    starts = stored(starts.select("shingle", "doc_id", "size", "left", F.coalesce("component", "doc_id").alias("component")), "starts")

    # The largest component of a shingle is compared with the others only, never with itself.
    counts = starts.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    lists = counts.groupBy("shingle").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.sum("n").alias("n"), F.count("*").alias("components"))
    lists = stored(lists.where("components > 1").select("shingle", "main", F.ceil(F.col("n") / PART).cast("int").alias("parts")), "lists")
    starts = starts.join(sized_broadcast(lists, BROADCAST_IDS), "shingle").withColumn("in_main", F.col("component") == F.col("main"))
    near = starts.where((100 + percent) * F.col("left") >= 2 * percent * F.col("size"))
    near = near.select("shingle", "in_main", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.struct("doc_id", "size", "left", "component").alias("x"))
    met = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    far = starts.select(
        "shingle", F.explode(met).alias("in_main"), F.pmod(F.xxhash64("doc_id"), "parts").cast("int").alias("part"), F.struct("doc_id", "size", "left", "component").alias("y")
    )
    enough = (100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.size") + F.col("y.size"))
    same_list = [near[c] == far[c] for c in ("shingle", "in_main", "part")]
    pairs = near.join(far, [*same_list, F.col("x.component") != F.col("y.component"), F.col("x.size") <= F.col("y.size"), enough])
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def _among(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The documents that ``pairs`` (a, b) name."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    return docs.select("doc_id", "text").join(sized_broadcast(wanted, BROADCAST_IDS), "doc_id", "left_semi")


def confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough, as (src, dst)."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", both.alias("both"), (F.size("left") + F.size("right")).alias("sum"))
    return compared.where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )
