"""Finding benchmark items in a corpus, reworded ones included.

1. **Passages.** Texts are read as overlapping passages of ``2 * BLOCK`` words,
   each word weighted by its inverse document frequency over all distinct
   passages of the corpus, so a text doesn't hide by being copied often. Very
   common words weigh nothing, unless an item has no others. Only words of the benchmark can
   make a passage resemble an item. A passage in which they carry less than
   half of the weight goes no further: an item of at least ``2 * BLOCK`` words
   always fills more than that of some passage.
2. **Latent space.** A randomised singular value decomposition of the remaining
   passages: every task multiplies its passages with one random matrix, Spark
   sums the products, and the leading right singular vectors follow from that
   sum in a single pass.
3. **Search.** Passages close to a passage of an item in the latent space are
   candidates.
4. **Checks.** The words around a candidate are compared with the whole item by
   their longest common subsequence. Nearly all words in order is a leak. A
   looser match is one only if the answer, the item's last words unless a
   column gives it, also occurs word for word.

An item shorter than a passage can drown in the words around it, so items of
:data:`SHORTEST_RUN` to ``2 * BLOCK - 1`` words are also looked up word for word
at every place of every text.

Words are runs of letters, digits and non-ASCII characters in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.llm.text_arrays import LETTERS, Words, powers, slices, text_column, words_of

BLOCK = 8
BUCKET_BITS = 16
RANK = 192
OVERSAMPLING = 32
# Least share of a passage's squared weight that lies in benchmark words.
LEAST_SHARE = 0.5
# Least cosine of a candidate in the latent space.
LEAST_COSINE = 0.6
# Words in more than this share of passages carry no weight.
COMMON = 0.02
COPIED = 0.8
REWORDED = 0.6
ANSWER_WORDS = 4
# Items with fewer words count only if they occur word for word.
SHORT_ITEM = 8
# Shorter items are everyday phrases; they count only where they make up most of a passage.
SHORTEST_RUN = 4
# A benchmark with more words is searched for in several parts.
MOST_WORDS = 2_000_000


@dataclass
class Blocks:
    """Runs of :data:`BLOCK` words of some texts; block ``i`` starts at word ``first[i]`` of text ``row[i]``."""

    row: np.ndarray
    first: np.ndarray


def blocks_of(words: Words) -> Blocks:
    """Blocks of every text in order; the last of a text may be shorter."""
    counts = np.diff(words.first)
    blocks = -(-counts // BLOCK)
    row = np.repeat(np.arange(len(counts)), blocks)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return Blocks(row, words.first[row] + nth * BLOCK)


def passage_sums(values: np.ndarray, blocks: Blocks) -> np.ndarray:
    """Sums of a value per word over each passage: a block and the next one of its text."""
    sums = np.add.reduceat(values, blocks.first, axis=0)
    follows = np.flatnonzero(blocks.row[1:] == blocks.row[:-1])
    both = sums.copy()
    both[follows] += sums[follows + 1]
    return both


@dataclass(frozen=True)
class Item:
    """A benchmark text: its id, word hashes, their positions as bits, and its answer's hashes."""

    id: int
    words: tuple[int, ...]
    places: dict[int, int]
    answer: tuple[int, ...]

    def common(self, region: list[int]) -> int:
        """Length of the longest common subsequence with ``region``, one bit per word of the item."""
        everything = (1 << len(self.words)) - 1
        free = everything
        for word in region:
            hit = free & self.places.get(word, 0)
            if hit:
                free = ((free + hit) | (free - hit)) & everything
        return len(self.words) - free.bit_count()

    def leaked(self, region: list[int]) -> tuple[float, bool]:
        """Share of the item found in order, and whether it counts as a leak."""
        share = self.common(region) / len(self.words)
        if share < REWORDED:
            return share, False
        if len(self.words) < SHORT_ITEM:
            return share, _within(self.words, region)
        return share, share >= COPIED or _within(self.answer, region)


def _within(part: tuple[int, ...], region: list[int]) -> bool:
    """Whether ``part`` occurs in ``region`` as it is."""
    size = len(part)
    return size > 0 and any(tuple(region[i : i + size]) == part for i in range(len(region) - size + 1))


class ShortItems:
    """Items shorter than a passage, found word for word by the hash of all their words."""

    def __init__(self, items: list[Item]):
        self.items = items
        self.runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in range(SHORTEST_RUN, 2 * BLOCK):
            own = [i for i, item in enumerate(items) if len(item.words) == size]
            if own:
                keys = _runs(np.array([items[i].words for i in own], dtype=np.uint64).ravel(), size)[::size]
                order = np.argsort(keys, kind="stable")
                self.runs[size] = keys[order], np.array(own)[order]

    def find(self, words: Words) -> Iterator[tuple[int, int]]:
        """(row, item) of every place where an item occurs."""
        for size, (keys, own) in self.runs.items():
            found = _runs(words.hashes, size)
            low = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            begin = np.flatnonzero(keys[low] == found)
            row = np.searchsorted(words.first, begin, side="right") - 1
            inside = begin + size <= words.first[row + 1]
            for at, r in zip(begin[inside].tolist(), row[inside].tolist()):
                a, b = np.searchsorted(keys, found[at], side="left"), np.searchsorted(keys, found[at], side="right")
                here = tuple(words.hashes[at : at + size].tolist())
                yield from ((r, int(i)) for i in own[a:b] if self.items[i].words == here)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` successive words."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for k, power in enumerate(powers(size)[:size]):
        total += hashes[k : k + count] * power
    return total


@dataclass(frozen=True)
class Space:
    """Word weights by hash bucket, the benchmark's vocabulary, and the latent axes per vocabulary word."""

    weights: np.ndarray
    vocabulary: np.ndarray
    known: np.ndarray
    axes: np.ndarray

    def passages(self, words: Words) -> tuple[Blocks, np.ndarray, np.ndarray]:
        """Blocks of the texts, the passages with enough weight in benchmark words, and those on the axes."""
        blocks = blocks_of(words)
        if not len(blocks.row):
            return blocks, np.zeros(0, dtype=np.int64), self.axes[:0]
        bucket = words.hashes >> np.uint64(64 - BUCKET_BITS)
        weight = self.weights[bucket]
        maybe = np.flatnonzero(self.known[bucket])
        code = np.minimum(np.searchsorted(self.vocabulary, words.hashes[maybe]), len(self.vocabulary) - 1)
        sure = self.vocabulary[code] == words.hashes[maybe]
        maybe, code = maybe[sure], code[sure]
        own = np.zeros_like(weight)
        own[maybe] = weight[maybe]
        share = passage_sums(own * own, blocks) / np.maximum(passage_sums(weight * weight, blocks), 1e-9)
        chosen = np.flatnonzero(share >= LEAST_SHARE)
        if not len(chosen):
            return blocks, chosen, self.axes[:0]
        begin = blocks.first[chosen]
        end = np.minimum(begin + 2 * BLOCK, words.first[blocks.row[chosen] + 1])
        a, b = np.searchsorted(maybe, begin), np.searchsorted(maybe, end)
        sizes = b - a
        at = np.arange(sizes.sum()) + np.repeat(a - (np.cumsum(sizes) - sizes), sizes)
        terms = self.axes[code[at]] * weight[maybe[at]][:, None]
        return blocks, chosen, np.add.reduceat(terms, np.cumsum(sizes) - sizes, axis=0)


def _weights(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Inverse document frequency of every word bucket over all distinct blocks, and which buckets are very common."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0)):
                words = words_of(part, LETTERS)
                first = blocks_of(words).first
                sizes = np.diff(np.append(first, len(words.hashes)))
                # The 16-bit buckets of a block's words side by side are two 64-bit numbers.
                held = np.zeros((len(first), BLOCK), dtype=np.uint16)
                held[np.arange(BLOCK) < sizes[:, None]] = words.hashes >> np.uint64(64 - BUCKET_BITS)
                both = held.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(sizes.astype(np.int32))], names=["a", "b", "size"]
                )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(1 << BUCKET_BITS, dtype=np.int64), 0
        for batch in batches:
            held = np.column_stack([batch.column(k).to_numpy() for k in (0, 1)]).view(np.uint16)
            seen += np.bincount(held[np.arange(BLOCK) < batch.column(2).to_numpy()[:, None]], minlength=len(seen))
            total += batch.num_rows
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.append(used, -1)), "n": pa.array(np.append(seen[used], total))})

    blocks = docs.select("text").mapInArrow(cut, "a long, b long, size int").distinct()
    sums = blocks.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = sums.toPandas().set_index("bucket")["n"]  # at most one row per bucket
    counts = np.zeros(1 << BUCKET_BITS)
    total = max(int(found.get(-1, 0)), 1)
    found = found[found.index >= 0]
    counts[found.index] = found
    weights = np.log1p(total / (1 + np.minimum(counts, total)))
    return weights.astype(np.float32), counts > max(COMMON * total, 10)


def _latent_axes(docs: DataFrame, space: Space, items: pa.Array, seed: int = 7) -> np.ndarray:
    """The leading right singular vectors of the corpus passages and the benchmark's own."""
    size, width = len(space.vocabulary), min(RANK + OVERSAMPLING, len(space.vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast(space)
    draw = np.random.default_rng(seed).standard_normal((size, width)).astype(np.float32)
    columns = [f"y{k}" for k in range(width)]

    def product(parts: Iterator[pa.Array]) -> np.ndarray:
        """The passages' inner products times the random matrix: one row per vocabulary word."""
        random = np.random.default_rng(seed).standard_normal((size, width)).astype(np.float32)
        own = shared.value
        wide = Space(own.weights, own.vocabulary, own.known, random)
        total = np.zeros((size, width), dtype=np.float32)
        for part in parts:
            words = words_of(part, LETTERS)
            blocks, chosen, projected = wide.passages(words)
            if not len(chosen):
                continue
            begin = blocks.first[chosen]
            sizes = np.minimum(begin + 2 * BLOCK, words.first[blocks.row[chosen] + 1]) - begin
            at = np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
            code = np.minimum(np.searchsorted(own.vocabulary, words.hashes[at]), size - 1)
            sure = own.vocabulary[code] == words.hashes[at]
            passage = np.repeat(np.arange(len(chosen)), sizes)[sure]
            weight = own.weights[words.hashes[at][sure] >> np.uint64(64 - BUCKET_BITS)]
            order = np.argsort(code[sure], kind="stable")
            code, passage, weight = code[sure][order], passage[order], weight[order]
            heads = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
            for a in range(0, len(heads), 2000):  # bounded memory however many passages there are
                own_heads = heads[a : a + 2000]
                stop = heads[a + 2000] if a + 2000 < len(heads) else len(code)
                rows = projected[passage[own_heads[0] : stop]] * weight[own_heads[0] : stop, None]
                total[code[own_heads]] += np.add.reduceat(rows, own_heads - own_heads[0], axis=0)
        return total

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = product(part for batch in batches for _, part in slices(batch.column(0)))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(total[used, k].astype(np.float64)) for k in range(width))], names=["word", *columns]
        )

    sums = docs.select("text").mapInArrow(sketch, "word long, " + ", ".join(f"{c} double" for c in columns))
    found = sums.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()  # one row per vocabulary word
    y = product(part for _, part in slices(items)).astype(np.float64)
    y[found["word"].to_numpy()] += np.column_stack([found[c].to_numpy() for c in columns])
    basis, _ = np.linalg.qr(y)
    core = np.linalg.lstsq((basis.T @ draw).T, (basis.T @ y).T, rcond=None)[0]
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    return (basis @ vectors[:, np.argsort(-values)[:RANK]]).astype(np.float32)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: the document's id, the item's id, ``cosine`` of the best passage
    in the latent space (null if only a word-for-word search found the item),
    and ``copied``, the share of the item's words found in
    order. Both ids must be integers. Null, empty and wordless texts and items
    match nothing; repeated items are each reported.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    wanted = benchmark.select(
        F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text"), answer.alias("answer")
    ).where("item IS NOT NULL AND text IS NOT NULL")
    names = f"`{id_col}` long, `{item_col}` long, cosine double, copied double"
    words = wanted.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    parts, found = -(-words // MOST_WORDS), spark.createDataFrame([], names)
    weights, common = _weights(texts)
    for part in range(parts):
        own = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        if own.num_rows:
            found = found.union(_search(texts, own, weights, common, names))
    return found


def _search(texts: DataFrame, benchmark: pa.Table, weights: np.ndarray, common: np.ndarray, names: str) -> DataFrame:
    """The leaks of a benchmark small enough to be held by every task."""
    column = text_column(pa.concat_arrays(benchmark["text"].chunks))
    words = words_of(column, LETTERS)
    answers = words_of(text_column(pa.concat_arrays(benchmark["answer"].chunks)), LETTERS)
    items = []
    for i, item in enumerate(benchmark["item"].to_pylist()):
        own = tuple(words.hashes[words.first[i] : words.first[i + 1]].tolist())
        places: dict[int, int] = {}
        for k, word in enumerate(own):
            places[word] = places.get(word, 0) | 1 << k
        given = tuple(answers.hashes[answers.first[i] : answers.first[i + 1]].tolist())
        items.append(Item(item, own, places, given or own[-ANSWER_WORDS:]))
    vocabulary = np.unique(words.hashes)
    if not len(vocabulary):
        return texts.sparkSession.createDataFrame([], names)
    # Common words keep their weight where an item has no others, so that every item is searched for.
    bucket = words.hashes >> np.uint64(64 - BUCKET_BITS)
    telling = np.bincount(words.rows, ~common[bucket], minlength=len(items)) > 0
    common = common.copy()
    common[bucket[~telling[words.rows]]] = False
    weights = np.where(common, 0, weights)
    known = np.zeros(1 << BUCKET_BITS, dtype=bool)
    known[vocabulary >> np.uint64(64 - BUCKET_BITS)] = True
    known &= weights > 0
    space = Space(weights, vocabulary, known, np.zeros((len(vocabulary), 0), dtype=np.float32))
    space = Space(weights, vocabulary, known, _latent_axes(texts, space, column))
    blocks, chosen, queries = space.passages(words)
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    shared = texts.sparkSession.sparkContext.broadcast((space, items, ShortItems(items), blocks.row[chosen], queries))
    columns = [field.split()[0].strip("`") for field in names.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, items, short, item_of, queries = shared.value
        for batch in batches:
            for first, part in slices(batch.column(1)):
                words = words_of(part, LETTERS)
                blocks, chosen, passages = space.passages(words)
                passages = passages / np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
                best: dict[tuple[int, int], tuple[float, float]] = dict.fromkeys(short.find(words), (0.0, 1.0))
                for at in range(0, len(chosen), 4096):
                    close = passages[at : at + 4096] @ queries.T
                    for p, q in np.argwhere(close >= LEAST_COSINE).tolist():
                        item, block = items[item_of[q]], chosen[at + p]
                        row, size = int(blocks.row[block]), len(item.words)
                        begin = max(words.first[row], blocks.first[block] - size)
                        end = min(words.first[row + 1], blocks.first[block] + 2 * BLOCK + size)
                        copied, leak = item.leaked(words.hashes[begin:end].tolist())
                        if leak:
                            before = best.get((row, item_of[q]), (0.0, 0.0))
                            best[row, item_of[q]] = max(before[0], float(close[p, q])), max(before[1], copied)
                rows = sorted(best)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([first + r for r, _ in rows], pa.int64())),
                        pa.array([items[i].id for _, i in rows], pa.int64()),
                        pa.array([best[key][0] or None for key in rows], pa.float64()),
                        pa.array([best[key][1] for key in rows], pa.float64()),
                    ],
                    names=columns,
                )

    return texts.mapInArrow(search, names)
