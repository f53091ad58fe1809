"""Language identification by naive Bayes over hashed character n-grams.

A multinomial naive Bayes model counts character runs of one to three
characters per language. Texts are lower-cased and every stretch without
letters becomes one boundary, so digits, markup and punctuation carry no
weight. Runs are hashed into a fixed number of buckets, which bounds the model
whatever the corpus holds: 2 ** ``bits`` numbers per language.

Training counts every run of every labelled text inside the tasks and sums the
counts per bucket. The matrix of log-probabilities is broadcast, and each task
scores its texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from adrank.llm.text_arrays import slices

UNDETERMINED = "und"
BUCKET_BITS = 15
LONGEST_RUN = 3
# Longest stretch of characters scored at once.
WINDOW = 400_000
_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _letters


def character_runs(texts: list[str], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length, the buckets of all runs in text order and how many each text has."""
    joined = "\n".join(["", *texts])
    lowered = joined.lower()
    if len(lowered) != len(joined):  # a few characters become two
        texts = [text.lower() for text in texts]
    codes = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    begins = np.cumsum([0] + [len(text) + 1 for text in texts[:-1]])
    letter = _letter_table()[codes]
    keep = letter.copy()
    keep[:-1] |= letter[1:]  # the character before a word stands for the whole gap
    counts = np.add.reduceat(keep, begins, dtype=np.int64)
    codes = np.where(letter, codes, np.uint32(32))[keep] + np.uint32(1)
    ends = np.cumsum(counts)
    inside = np.ones(len(codes), dtype=bool)
    mixed = np.zeros(len(codes), dtype=np.uint32)
    for length in range(1, LONGEST_RUN + 1):
        if length > 1:
            last = ends - length + 1
            inside[last[counts >= length - 1]] = False
        mixed = mixed[: len(codes) - length + 1] * np.uint32(0x01000193) + codes[length - 1 :]
        spread = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
        yield spread[inside[: len(spread)]], np.maximum(counts - length + 1, 0)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, their log-priors, and log-probabilities by bucket and language."""

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray

    @property
    def bits(self) -> int:
        return len(self.weights).bit_length() - 1

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 without letters."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        totals = np.zeros((len(texts), len(self.languages)))
        lettered = np.zeros(len(texts), dtype=bool)
        for first, last, pieces in _windows(texts):
            for runs, counts in character_runs(pieces, self.bits):
                owned = np.flatnonzero(counts)
                if len(owned):
                    begins = (np.cumsum(counts) - counts)[owned]
                    for k, weights in enumerate(self.weights.T):
                        totals[first + owned, k] += np.add.reduceat(weights[runs], begins)
                    lettered[first + owned] = True
        totals += self.priors
        best = totals.argmax(axis=1)
        odds = np.exp(totals - totals.max(axis=1, keepdims=True))
        scores = np.where(lettered, 1 / odds.sum(axis=1), 0.0)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
        return names, scores


def _windows(texts: list[str]) -> Iterator[tuple[int, int, list[str]]]:
    """(first, last, texts) batches of bounded length; a longer text comes in pieces."""
    batch, size, first = [], 0, 0
    for i, text in enumerate(texts):
        if len(text) > WINDOW:
            if batch:
                yield first, i, batch
            for at in range(0, len(text), WINDOW):
                yield i, i + 1, [text[at : at + WINDOW]]
            batch, size, first = [], 0, i + 1
            continue
        batch.append(text)
        size += len(text)
        if size > WINDOW:
            yield first, i + 1, batch
            batch, size, first = [], 0, i + 1
    if batch:
        yield first, len(texts), batch


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", bits: int = BUCKET_BITS, smoothing: float = 0.5
) -> LanguageModel:
    """Fit the model on every row with a language; null texts and languages are left out.

    Only 2 ** ``bits`` counts per language reach the driver.
    """
    buckets = 1 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        texts_seen: dict[str, int] = {}
        for batch in batches:
            langs = batch.column(1)
            for first, part in slices(batch.column(0)):
                names = np.array(langs.slice(first, len(part)).to_pylist(), dtype=object)
                for name in set(names):
                    own = part.filter(pa.array(names == name)).to_pylist()
                    total = counts.setdefault(name, np.zeros(buckets, dtype=np.int64))
                    texts_seen[name] = texts_seen.get(name, 0) + len(own)
                    for _, _, pieces in _windows(own):
                        for runs, _ in character_runs(pieces, bits):
                            total += np.bincount(runs, minlength=buckets)
        for name, total in counts.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([name] * (len(used) + 1), pa.string()),
                    "bucket": pa.array(np.append(used, -1), pa.int64()),
                    "n": pa.array(np.append(total[used], texts_seen[name]), pa.int64()),
                }
            )

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counted = labelled.mapInArrow(count, "lang string, bucket long, n long")
    sums = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(sums["lang"].unique()))
    matrix = np.zeros((buckets + 1, len(languages)))
    matrix[sums["bucket"], [languages.index(x) for x in sums["lang"]]] = sums["n"]
    runs, texts = matrix[:-1] + smoothing, matrix[-1]
    return LanguageModel(
        languages,
        np.log(np.maximum(texts, 1) / max(texts.sum(), 1)),
        np.asfortranarray(np.log(runs / runs.sum(axis=0)).astype(np.float32)),
    )


def identify(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score"
) -> DataFrame:
    """``docs`` without its text column, with the predicted language and its probability.

    Whole texts are scored. A null text, or one without a letter, gets
    ``und`` and 0. Columns already named like the two new ones are replaced.
    """
    carried = [c for c in docs.columns if c not in (text_col, lang_col, score_col)]
    schema = StructType(
        [docs.schema[c] for c in carried]
        + [StructField(lang_col, StringType()), StructField(score_col, DoubleType())]
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for _, part in slices(batch.column(0)):
                some, odds = shared.value.predict(part.to_pylist())
                names += some
                scores.append(odds)
            columns = [*batch.columns[1:], pa.array(names, pa.string()), pa.array(np.concatenate(scores))]
            yield pa.RecordBatch.from_arrays(columns, names=[*carried, lang_col, score_col])

    return docs.select(F.col(text_col).cast("string"), *carried).mapInArrow(score, schema)
