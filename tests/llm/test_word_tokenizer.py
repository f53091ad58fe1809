"""Token ids of words."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

pytest.importorskip("tokenizers")

from adrank.llm.packing import WordTokenizer


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_plain_words_skip_steps_that_leave_them_as_they_are():
    whole = WordTokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    texts = ["the cafétière naïve straße", "It's 42 étude — ÉCOLE <|endoftext|>", "", "don't stop. ﬁn"]
    expected = [whole.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, begins = whole.encode(pa.array(texts, pa.large_string()))
    assert [ids[a:b].tolist() for a, b in zip(begins[:-1], begins[1:], strict=True)] == expected

    plain = WordTokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    plain.kinds[-1] = ("", None)
    assert plain.encode(pa.array(texts[:1], pa.large_string()))[0].tolist() == expected[0]
