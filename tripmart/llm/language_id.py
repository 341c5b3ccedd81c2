"""Language identification by unigram models over a fixed public vocabulary.

Each language gives every vocabulary piece a probability. The probability of a word is the sum
over all ways to cut it into pieces, found by the forward algorithm; the probabilities come from
expectation maximisation over the same cuts. A text's score sums over its words, and each
distinct word is scored once per worker.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.workers import kept

#: Runs of letters; longer ones are scored this many letters at a time.
WORD = regex.compile(r"\p{L}{1,24}")
#: Longest vocabulary piece used, in bytes.
LONGEST_PIECE = 16
#: Word scores that a Python worker remembers.
REMEMBERED_WORDS = 500_000
#: Characters scored together.
PART_CHARS = 1_000_000
#: Text without a letter.
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Piece probabilities per language: ``probabilities`` has a row per piece, a column per language."""

    languages: list[str]
    pieces: dict[bytes, int]
    probabilities: np.ndarray


def read_pieces(vocabulary_file: str) -> dict[bytes, int]:
    """The pieces of a byte-pair rank file (base64 piece, rank), numbered; all 256 single bytes are in it."""
    with open(vocabulary_file, "rb") as f:
        pieces = [base64.b64decode(line.split()[0]) for line in f if line.strip()]
    return {p: k for k, p in enumerate(sorted({p for p in pieces if len(p) <= LONGEST_PIECE} | {bytes([b]) for b in range(256)}))}


def lattice(words: list[str], pieces: dict[bytes, int]) -> tuple[list[tuple], np.ndarray]:
    """Every vocabulary piece inside every word, grouped by (start, end), ends ascending.

    Returns groups (start, end, word numbers, piece numbers) and the words' lengths in bytes. A
    word is read with a leading space, as the vocabulary does.
    """
    spelled = [b" " + w.encode() for w in words]
    found: dict[tuple[int, int], tuple[list[int], list[int]]] = {}
    for number, word in enumerate(spelled):
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - LONGEST_PIECE), end):
                piece = pieces.get(word[start:end])
                if piece is not None:
                    at = found.setdefault((end, start), ([], []))
                    at[0].append(number)
                    at[1].append(piece)
    groups = [(start, end, np.array(found[end, start][0]), np.array(found[end, start][1])) for end, start in sorted(found)]
    return groups, np.array([len(w) for w in spelled], np.int64)


def forward(groups: list[tuple], lengths: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """alpha[place, word, language]: the summed probability of all cuts of the word's first bytes."""
    alpha = np.zeros((int(lengths.max(initial=0)) + 1, len(lengths), probabilities.shape[1]))
    alpha[0] = 1
    for start, end, words, found in groups:
        alpha[end, words] += alpha[start, words] * probabilities[found]
    return alpha


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """The log probability of each word in each language, over all its cuts."""
    groups, lengths = lattice(words, model.pieces)
    return np.log(forward(groups, lengths, model.probabilities)[lengths, np.arange(len(words))])


def fit(words: list[str], counts: np.ndarray, languages: list[str], pieces: dict[bytes, int], rounds: int = 3) -> LanguageModel:
    """Piece probabilities by expectation maximisation; ``counts`` has a row per word, a column per language."""
    groups, lengths = lattice(words, pieces)
    every = np.arange(len(words))
    probabilities = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(rounds):
        alpha = forward(groups, lengths, probabilities)
        beta = np.zeros_like(alpha)
        beta[lengths, every] = counts / alpha[lengths, every]
        expected = np.full_like(probabilities, 0.01)
        for start, end, inside, found in reversed(groups):
            through = beta[end, inside] * probabilities[found]
            for k in range(len(languages)):
                expected[:, k] += np.bincount(found, alpha[start, inside, k] * through[:, k], len(pieces))
            beta[start, inside] += through
        probabilities = expected / expected.sum(axis=0)
    return LanguageModel(languages, pieces, probabilities)


def train(labelled: DataFrame, vocabulary_file: str, sample_docs: int = 300) -> LanguageModel:
    """Learn a model from ``labelled`` (doc_id, text, lang), rows without a label aside.

    Per language about ``sample_docs`` whole documents are taken, chosen by a hash of their id. The
    driver reads them one partition after another and keeps only their distinct words.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], read_pieces(vocabulary_file), np.ones((0, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample_docs / sizes[lang])])
    draw = (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) + 0.5) / 1_000_000
    sample = labelled.where(draw <= share[F.col("lang")]).select("lang", "text")
    totals: dict[str, np.ndarray] = {}
    for row in sample.toLocalIterator():
        column = languages.index(row["lang"])
        for word in WORD.findall(row["text"].lower()):
            totals.setdefault(word, np.zeros(len(languages)))[column] += 1
    words = sorted(totals)
    return fit(words, np.array([totals[w] for w in words]).reshape(-1, len(languages)), languages, read_pieces(vocabulary_file))


class Scorer:
    """Scores texts with a model, remembering the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def totals(self, texts: list[str | None]) -> np.ndarray:
        """The log probability of each text in each language."""
        words = [WORD.findall((t or "").lower()) for t in texts]
        missing = sorted(w for w in {w for found in words for w in found} if w not in self.places)
        if len(self.places) + len(missing) > REMEMBERED_WORDS:
            self.places, self.scores = {}, self.scores[:0]
            missing = sorted({w for found in words for w in found})
        for low in range(0, len(missing), 20_000):
            part = missing[low : low + 20_000]
            self.places.update(zip(part, range(len(self.places), len(self.places) + len(part)), strict=True))
            self.scores = np.concatenate([self.scores, word_scores(part, self.model)])
        return np.array([self.scores[[self.places[w] for w in found]].sum(axis=0) for found in words]).reshape(len(texts), -1)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each text, as (doc_id, lang_pred, score).

    ``score`` is the language's share of the total probability (0 to 1). Null texts and texts
    without a letter get ``und`` and 0, as does every text if the model knows no language. On a
    tie the first language in alphabetical order wins. Whole texts are scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    name = hash(model.probabilities.tobytes())

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = kept(("language", name), lambda: Scorer(LanguageModel(*shared.value)))
        languages = np.array([*scorer.model.languages, UNDETERMINED], object)
        for batch in batches:
            sizes = batch["text"].str.len().fillna(0).cumsum() // PART_CHARS
            for _, part in batch.groupby(sizes.to_numpy(), sort=True):
                texts = part["text"].tolist()
                found = np.zeros(len(texts))
                best = np.full(len(texts), len(languages) - 1)
                if len(languages) > 1:
                    totals = scorer.totals(texts)
                    known = np.array([bool(t) and WORD.search(t) is not None for t in texts])
                    best = np.where(known, totals.argmax(axis=1), best)
                    shares = np.exp(totals - totals.max(axis=1, keepdims=True))
                    found = np.where(known, 1 / shares.sum(axis=1), 0.0)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "lang_pred": languages[best], "score": found})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of all ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1
