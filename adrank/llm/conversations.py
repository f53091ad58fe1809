"""Conversations as training text, with a mask of what a model should learn.

Turns are gathered per conversation and rendered by a compiled template (see
:mod:`adrank.llm.templates`). In :data:`TURNS`, the default, roles and texts are
escaped, so control strings within them stay ordinary text and every turn can
be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrank.llm.templates import compile_template, unescape

TURNS = (
    "{% for turn in turns %}<turn>{{ turn.role | escape }}<says>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
_TURN = re.compile(r"<turn>((?:\\.|[^\\<])*)<says>((?:\\.|[^\\<])*)</turn>\n", re.S)


def format_conversations(
    turns: DataFrame,
    template: str = TURNS,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text and ``learn``, the spans to learn.

    Spans count characters, the end not included. Turns are in order of their
    number; equal numbers are ordered by role, then text, and repeated rows
    stay. Null roles and texts are empty.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    gathered = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    compile_template(template)  # a faulty template fails here, not in the tasks

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        write = compile_template(template)
        for batch in batches:
            done = [write({"turns": [dict(turn) for turn in own]}) for own in batch["turns"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "formatted": [text for text, _ in done],
                    "learn": [[{"start": a, "end": b} for a, b in spans] for _, spans in done],
                }
            )

    kind = turns.schema[id_col].dataType.simpleString()
    out = gathered.mapInPandas(render, f"id {kind}, formatted string, learn array<struct<start: long, end: long>>")
    return out.withColumnRenamed("id", id_col)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text that :data:`TURNS` rendered."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What can be read back from the result of :func:`format_conversations`, as digests.

    ``n_turns`` and ``turns_sha256`` (role and text of every turn, each followed
    by a line feed), ``loss_chars`` and ``loss_sha256`` (all text to learn, in
    order), and ``formatted_chars``.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own, text, spans in batch.itertuples(index=False, name=None):
                turns = read_turns(text)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                learnt = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
                sums = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (said, learnt)]
                rows.append((own, len(turns), sums[0], len(learnt), sums[1], len(text)))
            yield pd.DataFrame(
                rows, columns=["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            )

    kind = formatted.schema[id_col].dataType.simpleString()
    out = formatted.select(F.col(id_col).alias("id"), "formatted", "learn").mapInPandas(
        digest,
        f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
    return out.withColumnRenamed("id", id_col)
