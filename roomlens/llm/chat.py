"""Format conversations for training, with a loss mask over the assistant's words.

A whole conversation is rendered as one text and encoded once, with the place of every
token in that text. The places of the assistant's turns and of the tokens are both in
order, so binary search finds the tokens of each turn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from roomlens.session import ship_package

#: Control strings; each becomes one token, so that no token crosses the edge of a turn.
TURN, TEXT, END = CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
SCHEMA = "formatted string, token_ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start:int,stop:int>>"


def escaped(text: str) -> str:
    """``text`` without any control string; ``unescaped`` undoes it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The conversation's text and, for each turn, where its own text starts and stops."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escaped(role) + TEXT, escaped(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts read back from a rendered conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURNS.findall(formatted)]


def loss_mask(token_spans: np.ndarray, turn_spans: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which tokens overlap a turn, and the stretches of text that those tokens cover inside turns."""
    mask, covered = np.zeros(len(token_spans), bool), []
    first = np.searchsorted(token_spans[:, 1], turn_spans[:, 0], "right")
    last = np.searchsorted(token_spans[:, 0], turn_spans[:, 1], "left")
    for (start, stop), i, j in zip(turn_spans.tolist(), first, last):
        if i < j and start < stop:
            mask[i:j] = True
            covered.append((max(start, int(token_spans[i, 0])), min(stop, int(token_spans[j - 1, 1]))))
    return mask, covered


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens(list(CONTROLS))
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def format_conversations(df: DataFrame, tokenizer_dir: str | None = None, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of ``df(conv_id, turn, role, text)``.

    Gives the rendered text, its token ids, which tokens count for the loss
    and the stretches of text these cover. The byte-level tokenizer's file is read from
    ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR; the
    control strings get the next free ids. Turns are in order of ``turn``,
    equal ones by role and text; repeated rows are turns of their own; null
    roles and texts are empty; rows without a conversation id form one conversation.
    """
    spark = df.sparkSession
    ship_package(spark)
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # one file of a few MB

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(definition.value)
        for batch in batches:
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                text, spans = render([(t["role"], t["text"]) for t in turns])
                encoded = tokenizer.encode(text, add_special_tokens=False)
                learned = spans[[t["role"] == learned_role for t in turns]]
                mask, covered = loss_mask(np.array(encoded.offsets, np.int64).reshape(-1, 2), learned)
                yield pd.DataFrame({
                    "conv_id": pd.Series([conv_id], dtype=batch["conv_id"].dtype), "formatted": [text], "token_ids": [encoded.ids],
                    "loss_mask": [mask], "loss_spans": [[{"start": a, "stop": b} for a, b in covered]]})

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = df.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.mapInPandas(formatted, f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {SCHEMA}")
