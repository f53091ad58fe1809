"""The whole pipeline over odd rows and over empty tables. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in ("ka", "to", "mi", "su", "re") for b in ("lo", "vi", "na", "du") for c in ("n", "s", "t", "k")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, worst_start string, id string, others string"


def write(spark, folder, docs, labels, items) -> str:
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")

    table("documents", [(*row, "en", "web", 1, f"s{k}", "w", "i", "o") for k, row in enumerate(docs)], SCHEMA)
    table("labels", labels, "doc_id long, quality int, toxic int")
    table("benchmark", items, "item_id long, text string")
    return str(folder)


def run_stages(spark, folder) -> list[list]:
    """What each stage returns, with the documents written between stages as on a cluster."""
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = f"{folder}/stage-{k}"
        stage(spark, docs, folder).write.parquet(path)
        columns, docs = docs.columns, spark.read.parquet(path)
        assert k == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
        seen.append(docs.collect())
    return seen


def test_rows_with_null_and_repeated_ids(spark, tmp_path):
    rng = random.Random(5)

    def prose(n: int) -> str:
        return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n)) + "."

    clean = [prose(80) for _ in range(60)]
    toxic = [prose(40) + " You vile grubnok. " + prose(40) for _ in range(30)]
    item = prose(30)
    copied, leaked = prose(90), f"{prose(30)} {item} {prose(30)}"
    docs = [(k, text) for k, text in enumerate(clean + toxic)]
    docs += [(None, copied), (None, copied + " "), (3, copied), (None, copied.replace(copied.split()[0], "Other", 1))]
    docs += [(None, leaked), (4, leaked + " end"), (5, None), (5, None), (5, "")]
    labels = [(k, 1, int(k >= 60)) for k in range(90)]
    kept = run_stages(spark, write(spark, tmp_path, docs, labels, [(1, item), (2, None)]))

    texts = [[row.text for row in rows] for rows in kept[:-1]]
    assert not set(texts[0]) & set(toxic) and set(clean) <= set(texts[0])
    assert len(texts[0]) == len(docs) - len(toxic)
    assert len(texts[1]) == len({"".join((text or "").split()) for text in texts[0]})
    assert sum(text in {t for _, t in docs[90:94]} for text in texts[2] if text) == 1
    assert not any(item in (text or "") for text in texts[3])
    assert set(clean) <= set(texts[3])
    given = {f"s{k}": row for k, row in enumerate(docs)}
    assert all(given[row.score] == (row.doc_id, row.text) and row.worst_start == "w" for row in kept[3])
    assert len(kept[4]) >= len(kept[3])


@pytest.mark.parametrize("labelled", [[], [(1, 1, None)]])
def test_empty_tables(spark, tmp_path, labelled):
    folder = write(spark, tmp_path, [], labelled, [])
    assert corpus_pipeline.run(spark, folder).count() == 0
