"""Toxicity by multiple-instance learning: labels of documents, scores of sentences.

Only whole documents are labelled. Each sentence gets a probability from a
logistic model over its words, and a document is toxic if at least one of its
sentences is (noisy-or): ``1 - product(1 - p)``. Fitting that against the
document labels teaches the model which sentences carry the toxicity, so it
can also point at them. Only sentences with a telling word count one by one. All
others of a document share one base rate, or else any text would become toxic by
its length.

Fitting has two steps. Over all labelled documents, tasks count in how many
toxic and other documents each word bucket occurs, and the most telling buckets
become the features. The weights are then fitted on those documents, reduced to
those features, or on a random part of them if there are more than ``sample_rows``.
:func:`labelled_texts` draws a bounded sample of labels first, so that texts need
not be shuffled to meet their labels.

Words are runs of letters, digits and non-ASCII characters in lower case;
sentences end at ``.``, ``!``, ``?`` or a line feed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from adrank.llm.text_arrays import LETTERS, offsets_and_bytes, slices, words_of

BUCKET_BITS = 18
FEATURES = 4096
# Smallest z-score between toxic and other documents at which a bucket counts as telling.
LEAST_SCORE = 4.5
# Smallest share of toxic documents that hold it; rarer words mostly mark copies of one document.
LEAST_SHARE = 0.01
SAMPLE_ROWS = 30_000
PENALTY = 1e-7
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[10, 33, 46, 63]] = True


@dataclass
class Sentences:
    """Words as buckets with the sentence of each; sentence ``i`` of all belongs to ``row[i]``."""

    buckets: np.ndarray
    of_word: np.ndarray
    row: np.ndarray
    starts: np.ndarray


def sentences_of(part: pa.Array) -> Sentences:
    """The non-empty sentences of some texts."""
    _, data = offsets_and_bytes(part)
    words = words_of(part, LETTERS)
    if not len(words.starts):
        none = np.zeros(0, dtype=np.int64)
        return Sentences(none, none, none, none)
    rows, ends = words.rows, np.flatnonzero(_ENDS[data])
    closed = np.searchsorted(ends, words.starts)
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (closed[1:] != closed[:-1]) | (rows[1:] != rows[:-1])
    return Sentences(
        (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.cumsum(new) - 1, rows[new], words.starts[new]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of every word bucket, the bias of a sentence with a telling word, and that of a document."""

    weights: np.ndarray
    bias: float
    base: float

    def sentence_doubt(self, found: Sentences) -> np.ndarray:
        """Minus the log-probability that each sentence is harmless; 0 without a telling word."""
        if not len(found.row):
            return np.zeros(0)
        begins = np.searchsorted(found.of_word, np.arange(len(found.row)))
        weights = self.weights[found.buckets]
        telling = np.logical_or.reduceat(weights != 0, begins)
        return np.where(telling, np.logaddexp(0, np.add.reduceat(weights, begins) + self.bias), 0)

    def document_doubt(self, found: Sentences, doubt: np.ndarray, size: int) -> np.ndarray:
        """Minus the log-probability that each of ``size`` texts is harmless; 0 without words."""
        worded = np.bincount(found.row, minlength=size) > 0
        return np.bincount(found.row, doubt, minlength=size) + worded * np.logaddexp(0, self.base)


def fit_noisy_or(
    row: np.ndarray, label: np.ndarray, of_word: np.ndarray, feature: np.ndarray, size: int, steps: int = 300
) -> tuple[np.ndarray, float, float]:
    """Weights, bias and base that fit document labels: sentence ``i`` is in document ``row[i]``.

    ``of_word`` and ``feature`` give the sentence and feature of every word;
    sentences without any only add to the base of their document.
    Full-batch gradient steps with Adam and a small L2 penalty.
    """
    worded = np.bincount(row, minlength=len(label)) > 0
    telling, of_word = np.unique(of_word, return_inverse=True)
    row = row[telling]
    theta = np.zeros(size + 2)
    theta[-2:] = -7.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        logits = theta[-2] + np.bincount(of_word, theta[feature], minlength=len(row))
        doubt = np.bincount(row, np.logaddexp(0, logits), minlength=len(label)) + worded * np.logaddexp(0, theta[-1])
        slope = np.where(label == 1, -1 / np.expm1(np.clip(doubt, 1e-9, 50)), 1.0) / len(label)
        push = slope[row] / (1 + np.exp(-np.clip(logits, -50, 50)))
        base = slope[worded].sum() / (1 + np.exp(-theta[-1]))
        grad = np.concatenate([np.bincount(feature, push[of_word], minlength=size), [push.sum(), base]]) + PENALTY * theta
        first += 0.1 * (grad - first)
        second += 0.001 * (grad**2 - second)
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return theta[:-2], float(theta[-2]), float(theta[-1])


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The texts and labels of about ``rows`` labelled documents at most, drawn by a hash of their ids."""
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, label_col)
    share = min(1.0, rows / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64(id_col, F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select(id_col, text_col).join(F.broadcast(drawn), id_col).select(text_col, label_col)


def train(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    features: int = FEATURES,
    sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Fit the model on rows labelled 0 or 1; rows with another label or none are left out.

    Without any toxic row, or any other row, every text scores about the share
    of toxic rows.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = rows.where("label IN (0, 1)")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, totals = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64), np.zeros(2, dtype=np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            totals += np.bincount(labels, minlength=2)
            for first, part in slices(batch.column(0)):
                found = sentences_of(part)
                own = np.unique(found.row[found.of_word] << BUCKET_BITS | found.buckets)
                side = labels[first + (own >> BUCKET_BITS)]
                for label in (0, 1):
                    seen[label] += np.bincount(
                        own[side == label] & ((1 << BUCKET_BITS) - 1), minlength=1 << BUCKET_BITS
                    )
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_pydict(
            {
                "bucket": pa.array(np.append(used, -1)),
                "other": pa.array(np.append(seen[0][used], totals[0])),
                "toxic": pa.array(np.append(seen[1][used], totals[1])),
            }
        )

    counted = rows.mapInArrow(count, "bucket long, other long, toxic long")
    sums = counted.groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toPandas()
    totals = sums[sums["bucket"] == -1]
    n_other, n_toxic = int(totals["other"].sum()), int(totals["toxic"].sum())
    if not n_other or not n_toxic:
        share = min(max(n_toxic / max(n_other + n_toxic, 1), 1e-6), 1 - 1e-6)
        base = float(np.log(share / (1 - share)))
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), base, base)
    words = sums[sums["bucket"] >= 0]
    a, b = words["toxic"].to_numpy(float), words["other"].to_numpy(float)
    pooled = (a + b) / (n_toxic + n_other)
    score = (a / n_toxic - b / n_other) / np.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_other) + 1e-12)
    best = np.lexsort((words["bucket"], -score))[:features]
    clear = (score[best] >= LEAST_SCORE) & (a[best] >= LEAST_SHARE * n_toxic)
    clear[:1] = True
    telling = np.sort(words["bucket"].to_numpy()[best[clear]])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column(0)):
                found = sentences_of(part)
                place = np.minimum(np.searchsorted(telling, found.buckets), len(telling) - 1)
                known = telling[place] == found.buckets
                word_row = found.row[found.of_word[known]]
                begins = np.searchsorted(found.row, np.arange(len(part) + 1))
                cuts = np.searchsorted(word_row, np.arange(len(part) + 1))
                of_word = (found.of_word[known] - begins[word_row]).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "label": batch.column(1).slice(first, len(part)),
                        "sentences": pa.array(np.diff(begins)),
                        "of_word": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(of_word)),
                        "feature": pa.ListArray.from_arrays(
                            pa.array(cuts, pa.int32()), pa.array(place[known].astype(np.int32))
                        ),
                    }
                )

    picked = rows.where(F.rand(7) < sample_rows / (n_other + n_toxic)) if n_other + n_toxic > 1.1 * sample_rows else rows
    sample = picked.mapInArrow(
        reduce, "label int, sentences long, of_word array<int>, feature array<int>"
    ).limit(2 * sample_rows).toArrow().combine_chunks()
    sizes = sample["sentences"].to_numpy()
    lists = sample["of_word"].combine_chunks()
    base = np.repeat(np.cumsum(sizes) - sizes, lists.value_lengths().to_numpy())
    weights, bias, base_rate = fit_noisy_or(
        np.repeat(np.arange(len(sizes)), sizes),
        sample["label"].to_numpy(),
        base + lists.flatten().to_numpy(),
        sample["feature"].combine_chunks().flatten().to_numpy(),
        len(telling),
    )
    full = np.zeros(1 << BUCKET_BITS)
    full[telling] = weights
    return ToxicityModel(full, bias, base_rate)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep_text: bool = False
) -> DataFrame:
    """``docs`` with the toxicity of the whole text and its worst sentence; without the text unless asked for.

    New columns, replacing any of the same name: ``score`` from 0 to 1, and the
    character span ``worst_start`` to ``worst_end`` of the likeliest offending
    sentence where the score is at least 0.5, else null. Null, empty and
    wordless texts score 0.
    """
    new = [StructField("score", DoubleType()), StructField("worst_start", LongType()), StructField("worst_end", LongType())]
    carried = [c for c in docs.columns if c not in (text_col, *(f.name for f in new))]
    returned = [text_col, *carried] if keep_text else carried
    schema = StructType([docs.schema[c] for c in returned] + new)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def worst_span(part: pa.Array, row: int, start: int) -> tuple[int, int]:
        offsets, data = offsets_and_bytes(part)
        text = data[offsets[row] : offsets[row + 1]].tobytes()
        start -= int(offsets[row])
        ends = np.flatnonzero(_ENDS[np.frombuffer(text, np.uint8)[start:]])
        end = start + int(ends[0]) + 1 if len(ends) else len(text)
        return len(text[:start].decode("utf-8", "replace")), len(text[:end].decode("utf-8", "replace"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = np.zeros(batch.num_rows), [(None, None)] * batch.num_rows
            for first, part in slices(batch.column(0)):
                found = sentences_of(part)
                doubt = shared.value.sentence_doubt(found)
                total = -np.expm1(-shared.value.document_doubt(found, doubt, len(part)))
                scores[first : first + len(part)] = np.clip(total, 0, 1)
                for row in np.flatnonzero(total >= 0.5).tolist():
                    begin, end = np.searchsorted(found.row, [row, row + 1])
                    worst = begin + int(doubt[begin:end].argmax())
                    spans[first + row] = worst_span(part, row, int(found.starts[worst]))
            starts, ends = ([span[k] for span in spans] for k in (0, 1))
            kept = batch.columns if keep_text else batch.columns[1:]
            columns = [*kept, pa.array(scores), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return docs.select(F.col(text_col).cast("string"), *carried).mapInArrow(score, schema)
