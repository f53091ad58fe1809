"""Near duplicates: documents whose sets of word runs overlap by a given share.

A document is the set of its distinct runs of ``width`` words (lower-cased A-Z,
split at white space; a shorter text is one run). Two documents link when
``100 * common >= percent * all`` over their sets. The join is exact; only
64-bit hashes stand for runs, and 128 bits for whole sets.

1. **Equal parts.** All hashes are divided into parts. Two linked sets differ in few
   runs, so one of the first parts holds the same runs in both, and each of the first
   parts of a set is a key. A part holds several runs: a passage that many documents
   quote, or any other frequent run, meets different runs in each of them and makes no
   candidates by itself. Where links may differ in so many runs that parts would hold
   only one or two, sets index combinations of neighbouring runs instead; sets with too
   many empty parts index both.
2. **Cells.** Equal sets count once. Sets that share a key fall into one cell,
   a connected component over keys, so each text is fetched once however many
   keys it has, and no pair is ever written out.
3. **Verification.** Tasks intersect whole sets within a cell. A large cell is
   dealt in blocks, every two of which meet in one task, so memory stays
   bounded. Tasks return one link from each set to the first of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrank.llm.components import connected_components
from adrank.llm.tables import ROW, first_of_groups, numbered, staged
from adrank.llm.text_arrays import mix, shingles_of, slices, words_of

# Most neighbouring runs in a combination.
COMBINED = 3
# Bytes of hashed runs that a block of a cell holds at most, unless one set is larger.
BLOCK_BYTES = 8_000_000
BLOCK_ROWS = 1000
OTHER = np.uint64(0x5851F42D4C957F2D)


def _neighbour_keys(runs: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set (sorted hashes) is indexed; linked sets share at least one.

    Linked sets ``x`` and ``y`` differ in at most ``100 - percent`` in a hundred
    runs of their union. Those split the union's common runs into one stretch
    more than there are differences, so one of the first stretches is as long as
    a combination, and it ends within ``combined * (differences + 1)`` runs.
    """
    n, apart = len(runs), 100 - percent
    combined = COMBINED
    while combined > 1 and percent <= apart * (combined - 1):
        combined -= 1
    keys = []
    if n >= combined:
        differences = n * apart // percent  # a linked set has up to n * 100 / percent runs
        prefix = runs[: combined * (differences + 1)]
        key = np.zeros(len(prefix) - combined + 1, dtype=np.uint64)
        for k in range(combined):
            key = mix(key + prefix[k : k + len(key)])
        keys.append(key)
    if combined > 1 and n * (percent - apart * (combined - 1)) <= 100 * combined:
        keys.append(runs[: n - -(-n * percent // 100) + 1])
    return np.concatenate(keys) if keys else runs[:0]


def index_keys(runs: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set (sorted hashes) is indexed; linked sets that differ share at least one.

    All hashes are divided into parts of equal width. Linked sets differ in at most
    ``differences`` runs, so of the first ``differences + 1`` parts that aren't empty in
    both, one holds the same runs in both. The number of parts goes by the size of a set,
    in powers of two; a set whose links may be a power below is indexed there as well.
    If parts were to hold fewer runs than a combination, sets have :func:`_neighbour_keys`.
    """
    n, apart = len(runs), 100 - percent
    differences = n * apart // percent  # a linked set has up to n * 100 / percent runs
    if not differences:
        return runs[:0]
    # A part holds from half of percent**2 / (112.5 * apart) runs to all of that.
    if percent**2 < 225 * apart * COMBINED:
        return _neighbour_keys(runs, percent)
    keys, filled, mixed = [], True, mix(runs)
    for power in range((-(-n * percent // 100)).bit_length(), n.bit_length() + 1):
        most = ((1 << power) * 100 // percent) * apart // percent
        parts = np.uint64(most + most // 8 + 2)
        part = ((runs >> np.uint64(32)) * parts) >> np.uint64(32)
        begins = np.append(0, np.flatnonzero(part[1:] != part[:-1]) + 1)
        filled &= len(begins) > differences
        keys.append(mix(np.add.reduceat(mixed, begins)[: differences + 1] + parts))
    if not filled:  # two such sets may have only empty parts in common
        keys.append(_neighbour_keys(runs, percent))
    return np.concatenate(keys)


def _described(docs: DataFrame, width: int) -> DataFrame:
    """Per document: ``id``, ``n`` runs and the 128-bit digest of its set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column(1)):
                sets = shingles_of(words_of(part), width)
                low = [int(own.sum(dtype=np.uint64).view(np.int64)) for own in sets]
                high = [int(mix(own ^ OTHER).sum(dtype=np.uint64).view(np.int64)) for own in sets]
                columns = [pa.array(x, pa.int64()) for x in ([len(own) for own in sets], low, high)]
                ids = batch.column(0).slice(first, len(part))
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "n", "low", "high"])

    return docs.mapInArrow(describe, "id long, n long, low long, high long")


def _keyed(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(``low``, ``key``) for every index key of every set; equal sets have the same digest.

    Of the copies that a task reads, only the first sends its keys.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, part in slices(batch.column(0)):
                new = {int(own.sum(dtype=np.uint64)): own for own in shingles_of(words_of(part), width)}
                new = {digest: own for digest, own in new.items() if len(own) and digest not in seen}
                if not new:
                    continue
                seen.update(new)
                keys = [index_keys(own, percent) for own in new.values()]
                owner = np.repeat(np.array(list(new), dtype=np.uint64), [len(own) for own in keys])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in (owner, np.concatenate(keys))], names=["low", "key"]
                )

    return texts.select("text").mapInArrow(index, "low long, key long")


def _links_between(ids: np.ndarray, sets: list[np.ndarray], left: int, percent: int) -> list[tuple[int, int]]:
    """The links of a block, as one from each set to the first of its group.

    With ``left`` > 0, only sets before that position are compared with later ones.
    """
    sizes = np.array([len(s) for s in sets])
    runs, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, code, counts = np.unique(runs, return_inverse=True, return_counts=True)
    shared = counts[code] > 1  # runs of a single set can't be common
    column = (np.cumsum(counts > 1) - 1)[code[shared]]
    owner = owner[shared]
    rows = left or len(sets)
    common = np.zeros((rows, len(sets) - left), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = max(1, min(4096, 16_000_000 // max(len(sets), 1)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        matrix = np.zeros((len(sets), width), dtype=np.float32)
        matrix[owner[a:b], column[a:b] - at] = 1
        common += matrix[:rows] @ matrix[left:].T
    either = sizes[:rows, None] + sizes[None, left:] - common
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, j in np.argwhere((100 * common >= percent * either) & (common > 0)).tolist():
        a, b = root(i), root(j + left)
        parent[max(a, b)] = min(a, b)
    return [(int(ids[i]), int(ids[root(i)])) for i in range(len(sets)) if root(i) != i]


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For each document its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Documents without words (null, empty or blank texts) have 0 runs
    and link with nothing. Ids are integers and may be null or repeated: every
    row has its own result, and a group without any id has a null component.
    Other columns are ignored.
    """
    rows = numbered(docs).select(ROW, F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    groups = staged(_groups(rows.select(F.col(ROW).alias("id"), "text"), width, percent), "groups")
    found = groups.join(rows.select(ROW, "id"), ROW)
    # Most groups are single rows, which need no aggregation.
    shared = groups.where(f"{ROW} <> group").select("group").distinct()
    smallest = found.join(shared, "group", "left_semi").groupBy("group").agg(F.min("id").alias("smallest"))
    component = F.coalesce("smallest", "id").alias("component_id")
    return found.join(smallest, "group", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest id; ids may be null or repeated."""
    rows = numbered(docs)
    texts = rows.select(F.col(ROW).alias("id"), F.col(text_col).cast("string").alias("text"))
    groups = _groups(texts, width, percent).select(ROW, "group")
    return first_of_groups(rows, groups, F.col(id_col).isNull(), F.col(id_col))


def _groups(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per :func:`numbered` row its number, ``n`` runs and ``group``, the smallest number that links lead to."""
    described = staged(_described(texts, width), "sets")
    classes = described.where("n > 0").groupBy("low", "high").agg(F.min("id").alias("id"))

    # Cells: sets that are connected through keys; of equal sets, the smallest id stands for all.
    leader = F.min("low").over(Window.partitionBy("key"))
    together = _keyed(texts, width, percent).select(F.col("low").alias("a"), leader.alias("b")).where("a <> b")
    cells = connected_components(together)
    cells = cells.union(cells.select("component", "component").distinct()).withColumnRenamed("node", "low")
    cells = staged(cells.join(classes.select("low", F.col("id").alias("node")), "low").select("node", "component"), "cells")

    # Texts of all cells, dealt into blocks of bounded size.
    sized = cells.join(described.select(F.col("id").alias("node"), "n"), "node")
    totals = sized.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n") * 8 / BLOCK_BYTES), F.ceil(F.count(F.lit(1)) / BLOCK_ROWS)).cast("int").alias("blocks")
    )
    dealt = cells.join(totals, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    )
    members = dealt.join(texts.withColumnRenamed("id", "node"), "node").select(
        "component",
        "node",
        "block",
        "text",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    members = members.select(
        "component", "node", "block", "text", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["block", "node"])
        left = int((group["block"] == group["i"].iloc[0]).sum()) if group["i"].iloc[0] != group["j"].iloc[0] else 0
        sets = []
        for _, part in slices(pa.array(group["text"], pa.large_string())):
            sets += shingles_of(words_of(part), width)
        forest = []
        if left < len(sets) and len(sets) > 1:
            forest = _links_between(group["node"].to_numpy(), sets, left, percent)
        return pd.DataFrame(forest, columns=["a", "b"], dtype="int64")

    links = members.groupBy("component", "i", "j").applyInPandas(verify, "a long, b long")
    linked = connected_components(links)
    labels = (
        classes.join(linked.withColumnRenamed("node", "id"), "id", "left")
        .select("low", "high", F.coalesce("component", "id").alias("component_id"))
    )
    return (
        described.where("n > 0")
        .join(labels, ["low", "high"])
        .select("id", "n", "component_id")
        .union(described.where("n = 0").select("id", "n", "id"))
        .toDF(ROW, "n", "group")
    )
