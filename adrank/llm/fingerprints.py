"""Document fingerprints that keep weighted similarity, by consistent weighted sampling.

A text is the bag of its words (lower-cased A-Z, split at white space), each
weighted by how often it occurs. The likeness of two bags is the generalised
Jaccard similarity: the sum of the smaller weights over the sum of the larger.

Every sample of a fingerprint picks one word with a level of its weight. The pick
depends on random numbers that belong to the word and the sample, two of them
gamma distributed, so that two texts pick the same with a probability of exactly
their likeness. The share of equal samples therefore estimates it, with a
standard error of at most ``0.5 / sqrt(samples)``. Fingerprints of different
tables and runs can be compared, as nothing is learned from a corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from adrank.llm.text_arrays import mix, slices, text_column, words_of

SAMPLES = 128
# Hexadecimal digits of one sample; different picks look alike once in 65,536 times.
DIGITS = 4
# Bits of a value that may name its origin; texts are sampled in slices with fewer words.
MARK = np.int64((1 << 24) - 1)
SEEDS = mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)
ODD = np.uint64(0xD1342543DE82EF95)
# Random gamma values come from a table of so many levels, small enough for a processor's cache.
LEVEL_BITS = 14


def _gamma_levels(size: int = 1 << LEVEL_BITS) -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2 and scale 1, in the middle of ``size`` equal parts."""
    share = (np.arange(size) + 0.5) / size
    low, high = np.zeros(size), np.full(size, 40.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = -np.expm1(-middle) - middle * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return high


GAMMA = _gamma_levels()
LOG_GAMMA = np.log(GAMMA)


def _marked(values: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """``values`` with a whole number in place of their last bits, to know the least one's origin."""
    return (values.view(np.int64) & ~MARK | marks).view(np.float64)


def sample_picks(terms: np.ndarray, first: np.ndarray, samples: int) -> np.ndarray:
    """The picks of some bags: row ``i`` has the terms ``first[i]`` to ``first[i + 1]``, repeated by weight."""
    picks = np.zeros((len(first) - 1, samples), dtype=np.uint16)
    if not len(terms):
        return picks
    known, code = np.unique(terms, return_inverse=True)
    owner = np.repeat(np.arange(len(picks)), np.diff(first))
    pairs, weight = np.unique(owner * len(known) + code, return_counts=True)
    owner, code = pairs // len(known), pairs % len(known)
    heads = np.flatnonzero(np.diff(owner, prepend=-1))
    heavy = np.flatnonzero(weight > 1)
    # Every term of weight 1, then every heavier one of a row.
    origin = np.append(np.arange(len(known)), code[heavy])
    log_weight, light, own = np.log(weight[heavy]), np.arange(len(known)), code[heavy]
    marks = np.arange(len(known), len(origin))
    levels = np.zeros(len(origin), dtype=np.int64)
    for sample in range(samples):
        bits = known * SEEDS[sample]
        bits ^= bits >> np.uint64(32)
        bits *= ODD
        step = GAMMA[(bits >> np.uint64(64 - LEVEL_BITS)).view(np.int64)]
        drawn = LOG_GAMMA[(bits >> np.uint64(32) & np.uint64(len(GAMMA) - 1)).view(np.int64)]
        shift = (bits & np.uint64(0xFFFFFFFF)).view(np.int64) * 2.0**-32
        value = drawn + step * (shift - 1)
        # The term with the least value is picked. Of weight 1 the level is 0.
        found = _marked(value, light)[code]
        level = np.floor(log_weight / step[own] + shift[own])
        found[heavy] = _marked(value[own] - step[own] * level, marks)
        best = np.minimum.reduceat(found, heads).view(np.int64) & MARK
        levels[len(known) :] = level
        picks[owner[heads], sample] = mix(known[origin[best]] ^ mix(levels[best].view(np.uint64))) >> np.uint64(48)
    return picks


def add_fingerprints(docs: DataFrame, columns: Mapping[str, str], samples: int = SAMPLES) -> DataFrame:
    """``docs`` with a fingerprint of each text column in ``columns`` (text to new column) in its place.

    Fingerprints are hexadecimal text of ``4 * samples`` digits and replace columns of
    the same name; at most 1,024 samples. Equal texts have equal fingerprints. Texts without a word (null,
    empty or blank ones) have zeros only. Rows keep all other columns, whatever they hold.
    """
    texts = list(columns)
    carried = [name for name in docs.columns if name not in texts and name not in columns.values()]
    new = [StructField(name, StringType()) for name in columns.values()]
    schema = StructType([docs.schema[name] for name in carried] + new)

    def digest(column: pa.Array) -> pa.Array:
        found = []
        for _, part in slices(column):
            words = words_of(part)
            picks = sample_picks(words.hashes, words.first, samples).astype(">u2").tobytes().hex()
            found += [picks[at : at + DIGITS * samples] for at in range(0, len(picks), DIGITS * samples)]
        return pa.array(found, pa.string())

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # All columns at once, as they often share words; of equal texts only one is sampled.
            held = pa.concat_arrays([text_column(batch.column(k)) for k in range(len(texts))]).dictionary_encode()
            made, n = digest(held.dictionary).take(held.indices), batch.num_rows
            parts = [made.slice(k * n, n) for k in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns[len(texts) :], *parts], names=schema.fieldNames())

    return docs.select(*[F.col(name).cast("string") for name in texts], *carried).mapInArrow(fingerprint, schema)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """The share of equal samples of two fingerprints, from 0 to 1; null if one is null."""
    def sample(text: Column, at: Column) -> Column:
        return F.substr(text, at * DIGITS + 1, F.lit(DIGITS))

    equal = F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda at: sample(a, at) == sample(b, at))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(equal) / samples)
