"""Dropping lines that an earlier document already holds.

The keys of all lines seen so far lie in sorted runs, grouped in levels. A batch of documents is
merge-joined with the runs, keeps the lines whose keys are in none of them, and adds those keys
as a new run of the lowest level. When a level holds enough runs they are merged into one run of
the next level, so the number of runs to read grows with the logarithm of the batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.arrays import once
from tripmart.llm.storage import stored
from tripmart.llm.workers import release
from tripmart.sources.storage import new_run_root, remove_path

KEY = ["key_a", "key_b"]
RUN_SCHEMA = "key_a long, key_b long, doc_id long"


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """The 128-bit key of each line of at least ``min_chars`` characters: (doc_id, line, key_a, key_b).

    A key is the line without white space at either end and with A-Z in lower case.
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        for batch in batches:
            ids, places, digests = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for place, line in enumerate((text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")):
                    line = line.strip()
                    # A character takes at most four bytes.
                    if len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode("utf-8", "surrogatepass")) >= min_chars):
                        ids.append(doc_id)
                        places.append(place)
                        digests.append(xxhash.xxh3_128_digest(line))
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"doc_id": ids, "line": places, "key_a": halves[:, 0], "key_b": halves[:, 1]})

    return docs.select("doc_id", "text").mapInPandas(keys, "doc_id long, line int, key_a long, key_b long")


class LineRuns:
    """The keys of all lines seen so far, kept as levels of sorted runs in the shared folder."""

    def __init__(self, spark: SparkSession, runs_per_level: int = 2, min_chars: int = 10):
        self.spark = spark
        self.root = new_run_root(spark, "line-runs")
        self.runs_per_level = runs_per_level
        self.min_chars = min_chars
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def add(self, docs: DataFrame) -> DataFrame:
        """Take in a batch of documents; return the lines to drop, as (doc_id, dropped array<int>).

        A line stays in the smallest ``doc_id`` of the first batch that holds its key.
        """
        lines = stored(line_keys(docs, self.min_chars), "lines")
        fresh = lines.groupBy(KEY).agg(F.min("doc_id").alias("doc_id"))
        for path in self._paths():
            fresh = fresh.join(self._read(path).select(KEY).hint("merge"), KEY, "left_anti")
        fresh = self._read(self._write(fresh, level=0))
        owners = fresh.select(*KEY, F.col("doc_id").alias("owner"))
        repeated = lines.join(owners, KEY, "left").where("owner is null or owner != doc_id")
        dropped = stored(repeated.groupBy("doc_id").agg(F.collect_list("line").alias("dropped")), "dropped-lines")
        self._compact()
        return dropped

    def _paths(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(RUN_SCHEMA).parquet(path)

    def _write(self, run: DataFrame, level: int) -> str:
        path = f"{self.root}/run-{self.written}"
        self.written += 1
        run.select(*KEY, "doc_id").sortWithinPartitions(KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        return path

    def _compact(self) -> None:
        for level, paths in enumerate(self.levels):
            if len(paths) >= self.runs_per_level:
                merged = self._read(paths[0])
                for path in paths[1:]:
                    merged = merged.union(self._read(path))
                self._write(merged.repartition(*KEY), level + 1)
                self.levels[level] = []
                for path in paths:
                    remove_path(self.spark, path)


def dedup_lines(docs: DataFrame, batches: int = 4, min_chars: int = 10) -> DataFrame:
    """Drop each line of at least ``min_chars`` characters that a document of smaller id also holds.

    ``docs`` needs a unique, non-null integer ``doc_id`` and a ``text``. Returns all columns of
    ``docs`` with ``text`` holding the lines that stay, plus ``n_lines`` (before dropping) and
    ``n_dropped``; columns of these names are replaced, and one named ``dropped`` is left out. Lines repeated only inside one document
    stay. A null text has one empty line and stays null; a text that loses every line becomes
    empty. An empty table gives an empty result. The documents enter the line runs in
    ``batches`` ranges of ``doc_id``, in order.
    """
    runs = LineRuns(docs.sparkSession, min_chars=min_chars)
    shares = [k / batches for k in range(1, batches)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] or []))
    dropped = None
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        batch = docs
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        found = runs.add(batch)
        dropped = found if dropped is None else dropped.union(found)
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    joined = docs.drop("n_lines", "n_dropped", "dropped").hint("merge").join(dropped, "doc_id", "left").withColumn("n_lines", F.size(lines).cast("long"))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    kept = F.array_join(once(lines, lambda all_lines: F.transform(left, lambda i: F.get(all_lines, i))), "\n")
    return joined.withColumns(
        {
            "text": F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept),
            "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"),
        }
    ).select(*docs.drop("n_lines", "n_dropped", "dropped").columns, "n_lines", "n_dropped")
