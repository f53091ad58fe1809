"""Fingerprints, collocations and whitening against plain Python over small tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adrank.llm.collocations import collocations
from adrank.llm.fingerprints import add_fingerprints, likeness
from adrank.llm.whitening import characteristic_polynomial, greatest_roots, whiten

WORDS = "red green blue Stone river Hill wind rain sun moon".split()


def sentence(rng: np.random.Generator, size: int) -> str:
    return " ".join(rng.choice(WORDS + [f"w{k}" for k in range(40)], size))


# Fingerprints


def overlap(a: str, b: str) -> float:
    a, b = Counter(a.lower().split()), Counter(b.lower().split())
    return (a & b).total() / max((a | b).total(), 1)


def test_likeness_estimates_the_weighted_similarity(spark):
    rng = np.random.default_rng(1)
    texts = [sentence(rng, n) for n in (5, 40, 300)]
    pairs = [(a, " ".join([*a.split()[: len(a.split()) * k // 4], *b.split()])) for a in texts for b in texts for k in range(5)]
    made = add_fingerprints(spark.createDataFrame(pairs, "a string, b string").withColumns({"x": F.col("a"), "y": F.col("b")}), {"x": "x", "y": "y"}, 1024)
    rows = made.withColumn("near", likeness(F.col("x"), F.col("y"), 1024)).collect()
    errors = [row.near - overlap(row.a, row.b) for row in rows]
    assert max(map(abs, errors)) < 5 * 0.5 / math.sqrt(1024)
    assert abs(np.mean(errors)) < 0.01


def test_fingerprints_of_odd_rows(spark):
    long = "word " * 300_000 + "end"
    rows = [(1, None, "a"), (None, "", "b"), (1, " \t\n", None), (2, "One two two", "c"), (3, "one two two", "d"), (4, long, "e"), (4, long, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = add_fingerprints(docs, {"text": "fingerprint"})
    assert found.columns == ["doc_id", "fingerprint"]
    prints = [row.fingerprint for row in found.collect()]
    assert len(prints) == 7 and {len(x) for x in prints} == {512}
    assert prints[0] == prints[1] == prints[2] == "0" * 512
    assert prints[3] == prints[4] != prints[5] == prints[6]
    assert add_fingerprints(docs.limit(0), {"text": "fingerprint"}).count() == 0


# Collocations


def expected_phrases(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({k: k + 32 for k in range(65, 91)})):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        within = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= frequent[p[i:j]]
        }
        ranked = []
        for p, a in frequent.items():
            if p not in within:
                score, k = min((1000 * a * totals[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("least, longest, top", [(3, 5, 2000), (2, 3, 7), (20, 5, 50)])
def test_collocations_equal_a_plain_count(spark, least, longest, top):
    rng = np.random.default_rng(2)
    rows = [("en", sentence(rng, 60) + ".\nOf Course, of course!") for _ in range(60)]
    rows += [(None, "a a a a a a\ta  a b"), ("und", "a a a;a a"), ("fr", None), ("fr", ""), ("fr", "Été été: été Été"), ("en", rows[0][1])] * 3
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, count int")
    found = sorted(tuple(row) for row in collocations(docs, least=least, longest=longest, top=top).collect())
    assert found and found == expected_phrases(rows, least, longest, top)


def test_collocations_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("en", "only once"), ("en", None)], "lang string, text string")
    assert collocations(docs).count() == 0
    assert collocations(docs.limit(0)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


# Whitening


def test_roots_of_a_known_polynomial(spark):
    # Eigenvalues 7, 7, 3, 1 and 0 by construction, hidden by an orthogonal change of axes over 5.
    turn = np.eye(5, dtype=object)
    turn[:2, :2] = [[3, 4], [-4, 3]]
    turn[2:, 2:] = np.eye(3, dtype=object) * 5
    matrix = turn @ np.diag(np.array([7, 3, 7, 1, 0], dtype=object)) @ turn.T
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [int(round(c)) for c in np.poly([175, 75, 175, 25, 0])[::-1]]
    assert greatest_roots(polynomial, 9, bits=0) == [175, 175, 75, 25]


def test_whitening_equals_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 5, 1] + 4).astype(np.float32)
    vectors[:, 5] = vectors[:, 0]  # a dimension that adds nothing
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(0, rows[0][1]), (None, rows[1][1])]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0])]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], "vec_id long, embedding array<float>, n string")
    found = whiten(table).toPandas()
    assert len(found) == 302 * 5

    steps = np.floor(64 * vectors.astype(float))
    fitted = np.unique(steps, axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, axes = values[:0:-1], axes[:, :0:-1]
    expected = (steps - fitted.mean(axis=0)) @ axes / np.sqrt(values)
    got = found[found["vec_id"].between(1, 299)].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(got) - np.abs(expected[1:])).max() < 1e-9
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {len(fitted)}
    shares = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values / values.sum(), rtol=1e-10)
    apart = ((len(fitted) * steps - fitted.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(x) for x in found[(found["component"] == 1) & (found["vec_id"] == 7)]["deviation"]] == [int(apart[7])]


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0
