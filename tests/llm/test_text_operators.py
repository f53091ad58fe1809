"""The text operators against plain Python, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from adrank.llm import language, packing, toxicity
from adrank.llm.components import connected_components
from adrank.llm.conversations import format_conversations, read_turns
from adrank.llm.decontamination import find_leaks
from adrank.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from adrank.llm.licenses import find_licenses
from adrank.llm.line_duplicates import drop_site_lines
from adrank.llm.near_duplicates import near_duplicates
from adrank.llm.sharding import assign_shards, write_shards
from adrank.llm.templates import TemplateError, compile_template, escape, unescape

DOCS = "doc_id long, text string, id string, score string"
VOCABULARY = [a + b + c for a in ("ka", "to", "mi", "su") for b in ("re", "lo", "vi", "na") for c in ("n", "s", "")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, blanks, a very long text, copies, and columns whose names clash with the results'."""
    rng = random.Random(3)
    long = prose(rng, 30_000)
    texts = [None, "", " \n\t", "one", "One", "on e", long, long + " ", "a b c", "a  b\nc", "émile ß 中文", "a b c"]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_exact_duplicates_follow_the_rules(spark, odd_docs):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    groups: dict[str, list] = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), i))
    expected = {
        i: (min(own)[1], len(own), min(own)[1] == i, hashlib.sha256(content.encode()).hexdigest())
        for content, own in groups.items()
        for _, i in own
    }
    got = {r.doc_id: tuple(r)[1:] for r in exact_duplicates(odd_docs).collect()}
    assert got == expected
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng = random.Random(5)
    texts = [r.text for r in odd_docs.collect()]
    for size in (2, 4, 9, 12, 40, 120):
        base = prose(rng, size).split()
        for edits in (0, 0, 1, 1, 2, 3, 6):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(size)] = "new" + str(rng.random())
            texts.append(" ".join(own[: size - rng.randrange(2)]))
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    for width, percent in ((3, 90), (5, 80), (1, 50), (2, 100)):
        sets = {}
        for i, text in enumerate(texts):
            words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            runs = {tuple(words[a : a + width]) for a in range(max(1, len(words) - width + 1))}
            sets[i * 3] = runs if words else set()
        parent = {i: i for i in sets}

        def root(x, parent=parent):
            return x if parent[x] == x else root(parent[x])

        for i in sets:
            for j in sets:
                common = len(sets[i] & sets[j]) if i < j else 0
                if common and 100 * common >= percent * len(sets[i] | sets[j]):
                    a, b = root(i), root(j)
                    parent[max(a, b)] = min(a, b)
        got = {r[0]: (r[1], r[2]) for r in near_duplicates(docs, width, percent).collect()}
        assert got == {i: (len(sets[i]), root(i)) for i in sets}, (width, percent)


def test_near_duplicates_deal_large_cells_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("adrank.llm.near_duplicates.BLOCK_ROWS", 7)
    base = prose(random.Random(1), 60)
    texts = [f"{base} end{i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}


def test_null_and_repeated_ids_lose_and_double_nothing(spark):
    rng = random.Random(9)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(None, a), (None, b), (7, c), (7, c), (7, d), (3, c + " more"), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted([a, b, c, d, c + " more"])
    for given in (docs, kept):
        last = corpus_pipeline.drop_near_copies(spark, given, "").collect()
        assert sorted(r.text for r in last) == sorted([a, b, d, c + " more"])
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect())
    assert found == [(0, 0), (0, 0), (0, 0), (3, 3), (7, 3), (7, 3), (7, 7)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found[i] == 0 for i in range(1, 51)) and all(found[i] == 100 for i in range(101, 160))
    assert 200 not in found


def test_packing_is_exact_whole_and_gapless(spark, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    strange = ["It's, ok... a.b, C'S x,. 12.5", "<|endoftext|> A <|ENDOFTEXT|>.", "é. İ, ſ.  x y Σ."]
    more = spark.createDataFrame([(100 + i, t, "", "") for i, t in enumerate(strange)], DOCS)
    docs = odd_docs.union(more)
    rows = packing.pack(docs, path).toPandas().sort_values(["doc_id", "piece"])
    for doc in docs.collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = rows[rows.doc_id == doc.doc_id]
        assert list(own.start) == list(range(0, len(ids), 2048)) and own.length.sum() == len(ids)
        assert list(own.ids_crc32) == [zlib.crc32(ids[a : a + 2048].tobytes()) for a in range(0, len(ids), 2048)]
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048


def test_packing_solver_places_every_piece():
    rng = np.random.default_rng(0)
    for size in (0, 1, 5, 300):
        counts = np.bincount(rng.integers(1, 101, size), minlength=101)
        patterns = packing.solve(counts, 100)
        placed = np.zeros(101, dtype=int)
        for pattern in patterns:
            assert sum(pattern.lengths) <= 100
            np.add.at(placed, list(pattern.lengths), pattern.times)
        assert (placed == counts).all()
        bound = packing.least_sequences(counts, 100)
        assert bound >= -(-int((counts * np.arange(101)).sum()) // 100)
        assert bound <= sum(p.times for p in patterns) <= bound + size // 100
    # Six pieces that fit no two together, and one that fits any of them.
    assert packing.least_sequences(np.bincount([60] * 6 + [40], minlength=101), 100) == 6


def test_packing_finds_exact_fillings_of_many_pieces():
    for k in (1, 50, 100_000):
        counts = np.zeros(2049, dtype=int)
        counts[[848, 300, 512]] = k, 4 * k, 4 * k
        assert sum(p.times for p in packing.solve(counts)) == 2 * k
    found = list(packing.fillings(12, np.bincount([8, 5, 4, 4, 4, 3, 3]), 0))
    assert found == [(8, 4), (5, 4, 3), (4, 4, 4)]


def test_language_on_held_out_texts(spark, odd_docs):
    rng = random.Random(2)
    sounds = {"aa": "ka to mi re", "bb": "zu xo qui wey", "cc": "ño éa ün ça"}
    rows = [(i, "".join(rng.choices(sounds[x].split() + [" "], k=80)), x) for i in range(60) for x in sounds]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 40"))
    scored = language.identify(docs.where("doc_id >= 40"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in scored)
    strange = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    assert [strange[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and len(strange) == odd_docs.count()
    empty = language.train(docs.where("false"))
    assert {r.lang_pred for r in language.identify(docs, empty).collect()} == {"und"}


def test_toxicity_finds_documents_and_sentences(spark, odd_docs):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        sentences = [prose(rng, 8) for _ in range(5)]
        if i % 4 == 0:
            sentences[3] = f"you {rng.choice(['blargh', 'zonk'])} {prose(rng, 3)}"
        rows.append((i, ". ".join(sentences) + ".", int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 300"))
    for r in toxicity.score_toxicity(docs.where("doc_id >= 300"), model, keep_text=True).collect():
        assert (r.score >= 0.5) == bool(r.toxic)
        if r.toxic:
            assert re.search("blargh|zonk", r.text[r.worst_start : r.worst_end])
    strange = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(strange) == odd_docs.count() and all(0 <= r.score < 0.5 for r in strange)
    one_sided = toxicity.train(docs.where("toxic = 0"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, one_sided).collect())


def test_long_clean_texts_are_not_toxic_by_their_length(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        sentences = [prose(rng, 8) for _ in range(5)]
        if i % 4 == 0 and i % 40:  # some toxic texts hold no telling word
            sentences[3] = f"you blargh {prose(rng, 3)}"
        rows.append((i, ". ".join(sentences) + ".", int(i % 4 == 0)))
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    clean = ". ".join(prose(rng, 5) for _ in range(20_000))
    long = spark.createDataFrame([(0, clean), (1, clean + ". you blargh")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(long, model).collect()}
    assert scores[0] < 0.5 <= scores[1]


def test_benchmark_leaks_are_found_and_clean_texts_left(spark, odd_docs):
    rng = random.Random(6)
    items = [(i, prose(rng, 18 + i)) for i in range(20)] + [(90, None), (91, "")]
    texts = {}
    for i in range(60):
        words = prose(rng, 150).split()
        if i < 20:
            leak = items[i][1].split()
            if i % 2:
                leak[5] = "changed"  # a reworded item
            words[40:40] = leak
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").union(
        odd_docs.selectExpr("doc_id + 1000", "text")
    )
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(20)}
    assert find_leaks(docs, benchmark.where("false")).count() == 0


def test_benchmark_leaks_are_found_however_often_they_occur(spark):
    rng = random.Random(8)
    copied, plain = prose(rng, 40), " ".join(rng.choice(VOCABULARY[:30]) for _ in range(32))
    texts = [copied] * 300 + [prose(rng, 150) for _ in range(100)]
    # All words of the second item are common everywhere.
    texts += [" ".join(rng.choice(VOCABULARY[:30]) for _ in range(150)) for _ in range(100)] + [plain]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, copied), (2, plain)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found == {(i, 1) for i in range(300)} | {(500, 2)}


def test_short_benchmark_items_are_found_word_for_word(spark):
    rng = random.Random(9)
    items = [(size * 10 + k, prose(rng, size)) for size in range(4, 16) for k in range(5)]
    items.append((999, items[0][1]))  # the same words again
    texts = []
    for _, item in items[:-1]:
        words = prose(rng, 300).split()
        words[150:150] = item.upper().split()
        texts.append(" ".join(words))
    first = items[0][1].split()
    texts += [" ".join(first[:2]), " ".join(first[2:]), prose(rng, 300)]  # an item over two texts is none
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    plain = {(d, i) for d, text in enumerate(texts) for i, item in items if f" {item} " in f" {text.lower()} "}
    assert found == plain and (0, 999) in found


@pytest.mark.parametrize("share", [0.1, 0.2, 0.3])
def test_reworded_benchmark_items_are_found(spark, share):
    rng = random.Random(10)
    items = [(i, prose(rng, 30)) for i in range(20)]
    texts = []
    for _, item in items:
        words, leak = prose(rng, 200).split(), item.split()
        for k in rng.sample(range(26), int(30 * share)):
            leak[k] = "changed"
        texts.append(" ".join(words[:90] + leak + words[90:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(i, i) for i in range(20)}


def test_shards_are_split_only_where_needed_whatever_the_ids(spark, tmp_path):
    rng = random.Random(11)
    ids = [None] * 60 + [7] * 80 + list(range(100, 160))
    rows = [(i, None if k % 9 == 0 else "x" * rng.choice([1, 40, 300, 2500]), f"row {k}", "own") for k, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tag string, shard string")
    got = assign_shards(docs, limit=2000).toPandas()
    assert sorted(got["doc_id"].fillna(-1)) == sorted(-1 if i is None else i for i in ids)

    def under(prefix: str):
        return got[got["shard"].str.startswith(prefix)]

    for shard, own in got.groupby("shard"):
        assert own["bytes"].sum() <= 2000 or len(own) == 1
        assert (own["shard_bytes"] == own["bytes"].sum()).all() and len(under(shard)) == len(own)
        above = under(shard[:-1])  # the bucket it was split from was too large
        assert above["bytes"].sum() > 2000 and len(above) > 1

    write_shards(docs, str(tmp_path / "shards"), limit=2000)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r.tag for r in back.collect()) == sorted(row[2] for row in rows)
    assert back.select("shard").distinct().count() == got["shard"].nunique()


def test_shards_fit_and_form_a_directory(spark, odd_docs):
    rows = assign_shards(odd_docs, limit=2000).toPandas()
    sums = rows.groupby("shard")["bytes"].agg(["sum", "size"])
    assert len(rows) == odd_docs.count()
    assert ((sums["sum"] <= 2000) | (sums["size"] == 1) | (rows.groupby("shard")["bytes"].min() == 0)).all()
    names = sorted(sums.index)
    assert all(not b.startswith(a) for a, b in zip(names, names[1:]))
    assert assign_shards(odd_docs.where("false")).count() == 0


def test_site_lines_are_dropped_by_their_share(spark):
    page = "<html><script>var x = '<p>no</p>'</script><nav>Home</nav><p>Text <b>{0}</b></p><div>Foot</div></html>"
    rows = [(i, "https://Site.example:80/a", page.format(i)) for i in range(20)]
    rows += [(100, "https://other.example/", page.format(1)), (101, None, None)]
    found = drop_site_lines(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: (r.text, r.dropped) for r in found.collect()}
    assert got[3] == ("Text 3", 2) and got[100] == ("Home\nText 1\nFoot", 0) and got[101] == ("", 0)


def test_site_lines_equal_a_plain_count(spark):
    rng = random.Random(8)
    sites = {f"s{n}.example": n for n in (1, 2, 3, 4, 9, 40)}
    rows = []
    for host, size in sites.items():
        for k in range(size):
            lines = ["Menu", *rng.sample(["Offer", "News", "Terms", "Join us"], 2), f"Page {k}", rng.choice("abcdefgh")]
            rows.append((len(rows), f"http://{host}/{k}", "".join(f"<p>{line}</p>" for line in [*lines, "Menu"]), lines + ["Menu"], host))
    found = drop_site_lines(spark.createDataFrame([row[:3] for row in rows], "page_id long, url string, html string"))
    got = {row.page_id: row.text for row in found.collect()}
    for page, _, _, lines, host in rows:
        def boilerplate(line: str) -> bool:
            pages, total = sum(line in row[3] for row in rows if row[4] == host), sites[host]
            return pages > 0.1 * total and (pages >= 5 or (pages >= 2 and 2 * pages > total))

        assert got[page] == "\n".join(line for line in lines if not boilerplate(line))
    assert "Menu" in got[0] and "Menu" not in "".join(got[k] for k in range(1, len(rows)))


def test_license_notices_with_their_differences(spark, odd_docs):
    texts = [
        "intro\nLicensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 1.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "We talked about a license for fishing.",
        "x " * 3000 + "Released under the MIT License. " + "y " * 3000,
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.line, r.license, r.missing) for r in find_licenses(docs).collect()}
    assert found[0] == (1, "Apache-2.0", "") and found[2][1] == "GPL-3.0" and 1 not in found and 3 not in found
    assert find_licenses(odd_docs).count() == 0


def test_conversations_read_back_exactly(spark):
    tricky = "\\### Assistant: </turn> ok <says>\\\\<"
    rows = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (2, 0, None, None), (2, 0, "assistant", "")]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in found.collect()}
    assert read_turns(got[1].formatted) == [("user", tricky), ("assistant", tricky)]
    assert [unescape(got[1].formatted[s.start : s.end]) for s in got[1].learn] == [tricky]
    assert read_turns(got[2].formatted) == [("", ""), ("assistant", "")]


def test_template_language():
    render = compile_template(
        "{# note #}{% if 1 == 2 %}never{% elif names %}{% for n in names %}{{ loop.index }}{{ n['a'] | upper }}"
        "{% if not loop.last %}, {% endif %}{% endfor %}{% else %}none{% endif %}{{ 'x' + '\\n' }}"
    )
    assert render({"names": [{"a": "p"}, {"a": "q"}]})[0] == "1P, 2Qx\n"
    assert render({})[0] == "nonex\n"
    assert compile_template("{{ a.__class__ }}")({"a": "text"})[0] == ""
    for faulty in ("{% if a %}", "{{ a | run }}", "{% import os %}", "{{ a() }}", "{% endfor %}"):
        with pytest.raises((TemplateError, IndexError)):
            compile_template(faulty)
    assert unescape(escape("a\\<b\n<")) == "a\\<b\n<"
