"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents are tokenised, ended with a separator id and, only where longer than
a sequence, cut into pieces of exactly one sequence and a rest. Which document
a piece comes from doesn't matter for packing, only its length, and there are
at most ``capacity`` different lengths. So the problem is solved on the counts
per length: a table of bounded size, whatever the corpus holds.

The solver is a bin completion search. It takes the longest remaining length,
goes through all fillings that could complete its sequence and that no other
filling dominates, and applies each to as many sequences at once as the counts
allow, then to fewer. The waste a solution may still make is what the best one
so far makes less one sequence; branches beyond it are pruned. The first
incumbent is best fit decreasing. The solution is a short list of patterns, each with its number of
sequences. Every piece then finds its place from its rank among the pieces of
its length, which tasks number on their own and offset by counts.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.llm.tables import staged
from adrank.llm.text_arrays import slices

CAPACITY = 2048
SEPARATOR = 0
# Words a task remembers the ids of before it starts afresh: about 35 MB.
REMEMBERED = 700_000
# Words given to the tokenizer at once.
TOGETHER = 5_000
# Text is tokenised in slices of about this many bytes, in which each word is looked up once.
SLICE_BYTES = 8_000_000
# Fillings that the search looks at before it settles for the best solution so far.
STEPS = 20_000
DESCENTS = 40


class WordTokenizer:
    """Token ids of texts by a tokenizer that never joins text across white space.

    Such a tokenizer gives a text the ids of its words in order, so every
    distinct word is tokenised once. A Latin letter and a full stop or comma after
    it are always separate tokens and are looked up apart.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.lower_case = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode(
            "a", add_special_tokens=False
        ).ids
        # Lower-case words need only the steps that change or split them.
        letters, accented = "abcdefghijklmnopqrstuvwxyz" * 2, "aßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
        rules, splits = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # An added token of letters may stand inside a word.
        added = any(token.content.isalpha() for token in self.tokenizer.get_added_tokens_decoder().values())
        self.kinds = []
        if not added and (splits is None or [x for x, _ in splits.pre_tokenize_str(letters)] == [letters]):
            if rules is None or rules.normalize_str(letters) == letters:
                self.kinds.append(("^[a-z]+$", Tokenizer(self.tokenizer.model)))
        if not added and splits is not None and (rules is None or rules.normalize_str(letters + accented) == letters + accented):
            self.kinds.append(("^[a-zß-öø-ÿ]+$", Tokenizer(self.tokenizer.model)))
            self.kinds[-1][1].pre_tokenizer = splits
        self.kinds.append(("", self.tokenizer))
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.begins = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, words: pa.Array) -> None:
        sizes, parts = [], []
        for pattern, tokenizer in self.kinds:
            chosen = pc.match_substring_regex(words, pattern)
            own, words = words.filter(chosen), words.filter(pc.invert(chosen))
            self.words = pa.concat_arrays([self.words, own])
            for at in range(0, len(own), TOGETHER):  # the tokenizer's results take far more memory than the ids
                some = own.slice(at, TOGETHER).to_pylist()
                ids = [x.ids for x in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                sizes += map(len, ids)
                parts.append(np.fromiter(chain.from_iterable(ids), dtype=np.uint32))
        self.begins = np.append(self.begins, self.begins[-1] + np.cumsum(sizes))
        self.ids = np.concatenate([self.ids, *parts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids begin (one entry more than texts)."""
        if self.lower_case and not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)  # fewer distinct words; control strings keep their case
        parted = pc.replace_substring_regex(texts, r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,])", r"\1 \2")
        lists = pc.ascii_split_whitespace(parted)
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_string())
        if len(self.words) > REMEMBERED:
            self._forget()
        known = pc.fill_null(pc.index_in(distinct, value_set=self.words), -1).to_numpy().astype(np.int64)
        new = known < 0
        if new.any():
            self._learn(distinct.filter(pa.array(new)))
            known = pc.index_in(distinct, value_set=self.words).to_numpy().astype(np.int64)
        place = known[coded.indices.to_numpy()]
        sizes = (self.begins[1:] - self.begins[:-1])[place]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(self.begins[place] - (ends - sizes), sizes)]
        words_before = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        return ids, np.append(0, ends)[words_before]


_tokenizers: dict[str, WordTokenizer] = {}


def pieces_of(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32`` and where it was made.

    ``task`` and ``nth`` number the pieces of one length within a task, so the
    rows must be written once before they are ranked.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _tokenizers:
            _tokenizers[tokenizer_path] = WordTokenizer(tokenizer_path)
        tokenizer, task = _tokenizers[tokenizer_path], TaskContext.get().partitionId()
        made = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for first, part in slices(batch.column(1), SLICE_BYTES):
                ids, begins = tokenizer.encode(part)
                sizes = np.diff(begins) + 1
                ids = np.insert(ids, begins[1:], SEPARATOR).astype("<u4")
                begins = np.append(0, np.cumsum(sizes))
                counts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(part)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                raw, at = memoryview(ids.tobytes()), 4 * (begins[row] + start)
                sums = [zlib.crc32(raw[a : a + 4 * n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                of_length = np.bincount(length, minlength=capacity + 1)
                nth = np.empty(len(row), dtype=np.int64)
                nth[order] = np.arange(len(row)) - np.repeat(np.cumsum(of_length) - of_length, of_length)
                nth += made[length]
                made += of_length
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column(0).slice(first, len(part)).take(pa.array(row)),
                        "piece": pa.array(piece.astype(np.int32)),
                        "start": pa.array(start),
                        "length": pa.array(length),
                        "ids_crc32": pa.array(sums, pa.int64()),
                        "task": pa.array(np.full(len(row), task, dtype=np.int64)),
                        "nth": pa.array(nth),
                    }
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    return rows.mapInArrow(
        cut, "id long, piece int, start long, length long, ids_crc32 long, task long, nth long"
    )


@dataclass(frozen=True)
class Pattern:
    """``times`` sequences that each hold pieces of these lengths, longest first."""

    lengths: tuple[int, ...]
    times: int


def fillings(
    room: int, counts: np.ndarray, most_waste: int, after: tuple[int, ...] | None = None
) -> Iterator[tuple[int, ...]]:
    """Every way to fill ``room`` that wastes at most ``most_waste``, found one by one.

    Least waste comes first, then the longest pieces. With ``after``, only what
    follows that filling in this order is listed.
    """
    sizes = np.flatnonzero(counts[: room + 1]).tolist()
    copies = [min(n, room // size) for size, n in zip(sizes, counts[sizes].tolist(), strict=True)]
    # Bit n of reach[i] tells whether pieces of the i smallest lengths can add up to n, so no attempt is in vain.
    reach, within = [1], (1 << room + 1) - 1
    for size, left in zip(sizes, copies, strict=True):
        sums, some = reach[-1], 1
        while left:
            some = min(some, left)
            sums |= sums << some * size
            left, some = left - some, 2 * some
        reach.append(sums & within)

    def exact(total: int, among: int, below: tuple[int, ...] | None) -> Iterator[tuple[int, ...]]:
        """Pieces of the ``among`` smallest lengths that add up to ``total``, in falling order from ``below``."""
        if not total:
            if below is None:
                yield ()
            return
        among = min(among, bisect_right(sizes, min(total, below[0]) if below else total))
        while among and reach[among] >> total & 1:
            among -= 1
            size = sizes[among]
            most, given = min(copies[among], total // size), 0
            if below and below[0] == size:
                given = below.count(size)
                most = min(most, given)
            for n in range(most, 0, -1):
                if reach[among] >> total - n * size & 1:
                    for rest in exact(total - n * size, among, below[n:] if n == given else None):
                        yield (size,) * n + rest

    first = 0 if after is None else room - sum(after)
    for waste in range(first, min(most_waste, room) + 1):
        yield from exact(room - waste, len(sizes), after if waste == first else None)


def dominated(filling: tuple[int, ...], room: int, counts: np.ndarray) -> bool:
    """Whether a piece left over could take the place of some pieces of ``filling`` that fit where it would go.

    The exchange costs no sequence, and what it leads to comes earlier among the :func:`fillings`.
    """
    one, more = 0, 1  # sums of one piece, and of none or several
    for size in filling:
        more |= (more & ~1 | one) << size
        one |= 1 << size
    waste, reached = room - sum(filling), 0
    one <<= 1  # a piece for another of its length changes nothing
    for sums, extra in ((more, waste), (one, waste - 1)):
        done = 0
        while done < extra:
            step = min(done + 1, extra - done)
            sums |= sums << step
            done += step
        reached |= sums if extra >= 0 else 0
    reached &= ~1
    while reached:
        size = (reached & -reached).bit_length() - 1
        if size > room:
            return False
        if counts[size] > filling.count(size):
            return True
        reached &= reached - 1
    return False


def _best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Every sequence filled with the longest piece that fits, again and again."""
    counts, made = counts.copy(), []
    while counts.any():
        own, room = [], capacity
        while len(fits := np.flatnonzero(counts[: room + 1])):
            own.append(int(fits[-1]))
            counts[own[-1]] -= 1
            room -= own[-1]
        times = 1 + _times(own, counts)
        for size in own:
            counts[size] -= times - 1
        made.append(Pattern(tuple(own), times))
    return made


def _times(lengths: Sequence[int], counts: np.ndarray) -> int:
    """How many sequences with pieces of these lengths the counts allow."""
    return min(int(counts[size]) // lengths.count(size) for size in set(lengths))


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For every ``k`` up to half the capacity: pieces longer than half need a
    sequence each, those longer than ``capacity - k`` have no room for a piece of
    ``k`` or more, and what the others can't take of such pieces needs more.
    """
    sizes = np.arange(len(counts))
    number, volume = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * sizes))
    half, k = capacity // 2, np.arange(capacity // 2 + 1)
    large = number[-1] - number[half + 1]
    middle = number[capacity - k + 1] - number[half + 1]
    room = middle * capacity - (volume[capacity - k + 1] - volume[half + 1])
    small = volume[half + 1] - volume[k]
    return int((large + np.maximum(0, -(-(small - room) // capacity))).max())


def solve(counts: np.ndarray, capacity: int = CAPACITY, steps: int = STEPS) -> list[Pattern]:
    """Patterns that hold ``counts[n]`` pieces of every length ``n`` in as few sequences as can be found.

    The result is the least possible if it reaches :func:`least_sequences` or
    the search ends by itself. Bin packing can take longer than anyone may wait,
    so the search stops after ``steps`` fillings with the best full solution so
    far. At most half of them go to single descents that leave the best filling now
    and then, since they find good solutions far from the first one.
    """
    bound, best = least_sequences(counts, capacity), _best_fit(counts, capacity)
    rng, half = np.random.default_rng(0), steps // 2
    for descent in range(DESCENTS):
        if steps > half and sum(p.times for p in best) > bound:
            best, steps = _search(counts, capacity, best, bound, steps, rng if descent else None, once=True)
    return _search(counts, capacity, best, bound, steps)[0]


def _search(
    counts: np.ndarray,
    capacity: int,
    best: list[Pattern],
    bound: int,
    steps: int,
    rng: np.random.Generator | None = None,
    once: bool = False,
) -> tuple[list[Pattern], int]:
    """The best solution found and the steps left; with steps left and without ``once``, none is better.

    With ``rng`` some fillings are passed over; with ``once`` the first dead end is the last.
    """
    counts, total = counts.copy(), int((counts * np.arange(len(counts))).sum())
    least = sum(p.times for p in best)
    path: list[Pattern] = []
    last: tuple[int, ...] = ()
    used = waste = 0
    while least > bound and steps > 0:
        steps -= 1
        allowed = (least - 1) * capacity - total - waste
        left = np.flatnonzero(counts)
        chosen = None
        if not len(left) and used < least:
            best, least = path.copy(), used
        elif len(left) and allowed >= 0 and used + least_sequences(counts, capacity) < least:
            longest = int(left[-1])
            room = capacity - longest
            counts[longest] -= 1
            # Sequences with the same longest piece come in the order of their fillings, so none is tried in two orders.
            after = last[1:] if last[:1] == (longest,) and not rng else None
            for filling in fillings(room, counts, allowed, after):
                steps -= 1
                if not dominated(filling, room, counts):
                    chosen = (longest, *filling)
                    if not rng or rng.random() > 0.1:
                        break
                if steps <= 0:
                    break
            counts[longest] += 1
        if chosen:
            spare = capacity - sum(chosen)
            times = _times(chosen, counts)
            path.append(Pattern(chosen, min(times, allowed // spare) if spare else times))
            change = path[-1].times
        elif path and not once:
            # One sequence less of the last pattern, then what follows it.
            pattern = path.pop()
            chosen, change = pattern.lengths, -pattern.times
            if pattern.times > 1:
                path.append(Pattern(chosen, pattern.times - 1))
                change = -1
        else:
            break
        for size in chosen:
            counts[size] -= change
        used += change
        waste += change * (capacity - sum(chosen))
        last = chosen
    return best, steps


@dataclass(frozen=True)
class Places:
    """For every length, rank ranges in order and the sequences and offset each range goes to."""

    length: np.ndarray
    from_rank: np.ndarray
    sequence: np.ndarray
    times: np.ndarray
    offset: np.ndarray


def places_of(patterns: list[Pattern], capacity: int = CAPACITY) -> Places:
    """The slots of a solution, by length and rank: one range for each piece of each pattern."""
    rows, sequence, ranks = [], 0, np.zeros(capacity + 1, dtype=np.int64)
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            rows.append((length, int(ranks[length]), sequence, pattern.times, offset))
            ranks[length] += pattern.times
            offset += length
        sequence += pattern.times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return Places(*table.T)


def pack(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """The place of every piece of every document in sequences of at most ``capacity`` tokens.

    Columns: the id, ``piece`` from 0, ``start`` (ids of the document before
    the piece), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), ``sequence_id`` and ``offset``. A null, empty or blank
    text is one piece that holds only the separator. Offsets have no gaps.
    """
    pieces = staged(pieces_of(docs, tokenizer_path, id_col, text_col, capacity), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    offsets = per_task.select("length", "task", before.alias("before"))
    totals = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()  # at most `capacity` rows
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in totals:
        counts[row["length"]] = row["n"]
    shared = docs.sparkSession.sparkContext.broadcast(places_of(solve(counts, capacity), capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = shared.value
        key = at.length * (1 << 48) + at.from_rank
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            slot = np.searchsorted(key, length * (1 << 48) + rank, side="right") - 1
            sequence = at.sequence[slot] + rank - at.from_rank[slot]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(at.offset[slot])],
                names=[id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    ranked = pieces.join(offsets, ["length", "task"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("rank")
    )
    return ranked.mapInArrow(
        place,
        f"`{id_col}` long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
