"""Phrases whose words occur together far more often than by chance.

Phrases are counted as stripes: a prefix keys a counter of the words that follow
it. Every task builds the stripes of the texts it reads, and the stripes of a prefix
are then merged element by element. A merged stripe holds the counts of all phrases
that extend the prefix by one word, so it also tells which of them occurs as often
as the prefix itself and thereby subsumes it.

Phrases grow by a word per pass over the texts. A phrase can only be frequent if
both of its parts without an outer word are, so tasks first look those up in a map
of fixed size, made from the pass before. Two phrases may share a place in that
map, which lets some rare ones through to the exact count but never loses any. The
map also tells over how many partitions the stripe of a very common prefix is dealt.

Text is lower-cased (A-Z) and split at ``.,;:!?`` and line ends into pieces, and
those at spaces and tabs into words. Phrases don't reach beyond their piece.
Everything is counted per group, such as the language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.llm.tables import staged
from adrank.llm.text_arrays import LOWER, mix, offsets_and_bytes, slices, words_of
from adrank.operators import rank_within

LEAST = 100
LONGEST = 5
TOP = 2000
NO_GROUP = "und"

ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
WORDS = np.where(ENDS, np.uint64(0), LOWER)
# Places in the map of frequent phrases, one byte each.
PLACES = 1 << 23
# A prefix that occurs more often has its stripe dealt over several partitions.
SPREAD = 1 << 20
# Distinct phrases that a task holds at most before it passes them on.
HELD = 2_000_000
# About so many prefixes share a row on their way to the merge, as most stripes are short.
TOGETHER = 8
NEXT = np.uint64(0x2545F4914F6CDD1D)


def group_seeds(groups: pa.Array) -> np.ndarray:
    """A 64-bit number per row that stands for its group."""
    coded = groups.dictionary_encode()
    seeds = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in coded.dictionary.to_pylist()]
    return np.array(seeds, dtype=np.uint64)[coded.indices.to_numpy()]


def keyed_words(part: pa.Array, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word of some rows: a key for group and word, its first byte, and the number of its piece."""
    words = words_of(part, WORDS)
    rows = words.rows
    _, data = offsets_and_bytes(part)
    pieces = np.cumsum(ENDS[data])[words.starts] + rows if len(rows) else rows
    return mix(words.hashes ^ seeds[rows]), words.starts, pieces


def longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The keys of phrases with one more word."""
    return mix(keys * NEXT + words)


def places(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - PLACES.bit_length() + 1)).astype(np.int64)


def _word_counts(docs: DataFrame) -> DataFrame:
    """(``group``, ``word``, ``key``, ``count``) of all words; the null word has the group's total."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds, names = group_seeds(batch.column(1)), batch.column(1).to_pylist()
            for first, part in slices(batch.column(0), 8_000_000):
                keys, starts, _ = keyed_words(part, seeds[first : first + len(part)])
                offsets, data = offsets_and_bytes(part)
                found, at, counts = np.unique(keys, return_index=True, return_counts=True)
                rows = np.searchsorted(offsets, starts[at], side="right") - 1
                stops = np.flatnonzero(WORDS[data] == 0)
                stops = np.append(stops, len(data))[np.searchsorted(stops, starts[at])]
                stops, text = np.minimum(stops, offsets[rows + 1]), data.tobytes()
                words = [text[a:b].lower().decode() for a, b in zip(starts[at].tolist(), stops.tolist(), strict=True)]
                groups = [names[first + row] for row in rows.tolist()]
                totals: dict[str, int] = {}
                for name, n in zip(groups, counts.tolist(), strict=True):
                    totals[name] = totals.get(name, 0) + n
                yield pa.RecordBatch.from_pydict(
                    {
                        "group": pa.array(groups + list(totals), pa.string()),
                        "word": pa.array(words + [None] * len(totals), pa.string()),
                        "key": pa.array(np.append(found, np.zeros(len(totals), np.uint64)).view(np.int64)),
                        "count": pa.array(np.append(counts, np.array(list(totals.values()), dtype=np.int64))),
                    }
                )

    counted = docs.mapInArrow(count, "group string, word string, key long, count long")
    return counted.groupBy("group", "word", "key").agg(F.sum("count").alias("count"))


def _frequent_places(phrases: DataFrame) -> np.ndarray:
    """The map of frequent phrases: 0, or one more than the bits by which a phrase's stripe is dealt."""
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("count") / SPREAD))) + 1
    place = F.shiftrightunsigned("key", 64 - PLACES.bit_length() + 1).cast("int")
    found = phrases.groupBy(place.alias("place")).agg(F.max(bits).cast("byte").alias("bits")).toArrow()
    width = np.zeros(PLACES, dtype=np.uint8)
    width[found["place"].to_numpy()] = found["bits"].to_numpy()
    return width


def _combined(*columns: np.ndarray) -> list[np.ndarray]:
    """Rows with equal keys (the first column) as one, their counts (the last) added up."""
    keys, at, place = np.unique(columns[0], return_index=True, return_inverse=True)
    return [keys, *(c[at] for c in columns[1:-1]), np.bincount(place, columns[-1], len(keys)).astype(np.int64)]


def _stripes(docs: DataFrame, size: int, width: np.ndarray) -> DataFrame:
    """The stripes that each task counts, for prefixes of ``size - 1`` words."""
    shared = docs.sparkSession.sparkContext.broadcast(width)

    span = PLACES // (int(np.count_nonzero(width)) // TOGETHER + 1)

    def rows_of(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        _, prefix, word, counts = held
        bits = shared.value[places(prefix)].astype(np.uint64) - np.uint64(1)
        bucket = places(prefix) // span
        segment = (word & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        order = np.lexsort((prefix, segment, bucket))
        bucket, segment = bucket[order], segment[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (segment[1:] != segment[:-1])
        heads = np.flatnonzero(new)
        ends = np.append(heads, len(order))
        entries = {"prefixes": prefix[order].view(np.int64), "words": word[order].view(np.int64), "counts": counts[order]}
        for a in range(0, len(heads), 1000):
            b = min(a + 1000, len(heads))
            cut, cuts = slice(ends[a], ends[b]), pa.array(ends[a : b + 1] - ends[a], pa.int32())
            lists = {name: pa.ListArray.from_arrays(cuts, pa.array(values[cut])) for name, values in entries.items()}
            keys = {"bucket": pa.array(bucket[heads[a:b]]), "segment": pa.array(segment[heads[a:b]])}
            yield pa.RecordBatch.from_pydict(keys | lists)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            seeds = group_seeds(batch.column(1))
            for first, part in slices(batch.column(0)):
                words, _, pieces = keyed_words(part, seeds[first : first + len(part)])
                prefix = words
                for k in range(1, size - 1):
                    prefix = longer(prefix[:-1], words[k:])
                # A phrase starts where a prefix is followed by a word of the same piece.
                starts = np.flatnonzero(pieces[size - 1 :] == pieces[: max(len(pieces) - size + 1, 0)])
                known = shared.value[places(prefix)] > 0
                starts = starts[known[starts] & known[starts + 1]]
                own, word = prefix[starts], words[starts + size - 1]
                held.append(_combined(longer(own, word), own, word, np.ones(len(own))))
                waiting += len(held[-1][0])
                if waiting > HELD:
                    held = [_combined(*map(np.concatenate, zip(*held, strict=True)))]
                    waiting = len(held[0][0])
                    if waiting > HELD // 2:
                        yield from rows_of(held[0])
                        held, waiting = [], 0
        if waiting:
            yield from rows_of(_combined(*map(np.concatenate, zip(*held, strict=True))))

    return docs.mapInArrow(count, "bucket long, segment long, prefixes array<long>, words array<long>, counts array<long>")


def _merged(stripes: DataFrame, least: int) -> DataFrame:
    """(``prefix``, ``next``, ``count``) of all phrases that occur at least ``least`` times.

    Stripes arrive ordered by bucket, so a task holds the merged stripes of one at a time.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries(held: list[np.ndarray]) -> pa.RecordBatch:
            done = held[3] >= least
            columns = [held[1][done].view(np.int64), held[2][done].view(np.int64), held[3][done]]
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["prefix", "next", "count"])

        held, last = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                buckets = part.column(0).to_numpy()
                if held is not None and buckets[0] != last:
                    yield entries(held)
                    held = None
                sizes = part.column(1).value_lengths().to_numpy()
                prefix, word, counts = (part.column(k).flatten().to_numpy() for k in (1, 2, 3))
                prefix, word = prefix.view(np.uint64), word.view(np.uint64)
                new = [longer(prefix, word), prefix, word, counts]
                open_rows = np.repeat(buckets == buckets[-1], sizes)
                if held is not None:
                    new = list(map(np.concatenate, zip(held, new, strict=True)))
                    open_rows = np.append(np.full(len(held[0]), last == buckets[-1]), open_rows)
                yield entries(_combined(*(column[~open_rows] for column in new)))
                held, last = _combined(*(column[open_rows] for column in new)), buckets[-1]
        if held is not None:
            yield entries(held)

    dealt = stripes.repartition("bucket", "segment").sortWithinPartitions("bucket")
    return dealt.select("bucket", "prefixes", "words", "counts").mapInArrow(merge, "prefix long, next long, count long")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    group_col: str = "lang",
    least: int = LEAST,
    longest: int = LONGEST,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of every group by score: ``group_col``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in two
    where that gives the lowest score, ``1000 * a * n / (l * r)`` rounded down, with
    ``l`` and ``r`` the counts of its parts and ``n`` that of all words. The first of
    equal cuts counts. Phrases that always occur within a longer one are left out.
    Equal scores are ranked by ``a``, then by phrase.

    Null texts are empty and null groups are named ``und``. Repeated rows all count,
    other columns are ignored, and without frequent phrases the result is empty.
    """
    texts = docs.select(
        F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(group_col).cast("string"), F.lit(NO_GROUP)).alias("group")
    )
    words = staged(_word_counts(texts).where(f"word IS NULL OR count >= {int(least)}"), "words")
    totals = words.where("word IS NULL").select("group", F.col("count").alias("n"))
    words = words.where("word IS NOT NULL")
    levels = [words.select("group", F.col("word").alias("phrase"), F.lit(1).alias("size"), "key", "count")]
    following = words.select(F.col("key").alias("next"), "word")

    def combined_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, word = (batch.column(k).to_numpy().view(np.uint64) for k in (3, 4))
            keys = pa.array(longer(prefix, word).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], keys, batch.column(5)], names=["group", "phrase", "size", "key", "count"])

    for size in range(2, longest + 1):
        before = levels[-1]
        width = _frequent_places(before)
        if not width.any():
            break
        found = _merged(_stripes(texts, size, width), least)
        named = before.withColumnRenamed("key", "prefix").drop("count").join(found, "prefix").join(following, "next")
        phrase = F.concat_ws(" ", "phrase", "word").alias("phrase")
        rows = named.select("group", phrase, F.lit(size).alias("size"), "prefix", "next", "count")
        levels.append(staged(rows.mapInArrow(combined_key, before.schema), f"phrases_{size}"))

    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    return _scored(phrases, totals, top).withColumnRenamed("group", group_col)


def _scored(phrases: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The best phrases of every group, from the counts of all frequent ones."""
    words = F.split("phrase", " ")
    parts = F.explode(F.array(F.slice(words, 1, F.col("size") - 1), F.slice(words, 2, F.col("size") - 1)))
    inner = phrases.where("size > 2").select("group", parts.alias("part"), "count")
    within = inner.groupBy("group", F.concat_ws(" ", "part").alias("phrase")).agg(F.max("count").alias("longer"))
    apart = phrases.where("size > 1").join(within, ["group", "phrase"], "left").where("longer IS NULL OR longer < count")

    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = apart.select("group", "phrase", F.col("count").alias("a"), "size", cut.alias("k"))
    cuts = cuts.withColumn("left", F.concat_ws(" ", F.slice(words, F.lit(1), F.col("k"))))
    cuts = cuts.withColumn("right", F.concat_ws(" ", F.slice(words, F.col("k") + 1, F.col("size") - F.col("k"))))
    counts = phrases.select("group", F.col("phrase").alias("left"), F.col("count").alias("l"))
    cuts = cuts.join(counts, ["group", "left"]).join(counts.toDF("group", "right", "r"), ["group", "right"])
    # Decimals, as the products may pass 64 bits.
    exact = [F.col(name).cast("decimal(19,0)").alias(name) for name in ("a", "n", "l", "r")]
    cuts = cuts.join(totals, "group").select("group", "phrase", "k", *exact).withColumn("score", F.expr("(1000 * a * n) div (l * r)"))
    lowest = cuts.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = lowest.select("group", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = (F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc())
    ranked = rank_within(scored, ["group"], order, "rank").where(F.col("rank") <= F.lit(int(top)))
    numbers = [F.col(name).cast("long").alias(name) for name in ("a", "l", "r", "n", "score")]
    return ranked.select("group", F.col("rank").cast("long").alias("rank"), "phrase", *numbers)
