"""Conversation tokenization with offset-aligned loss masks.

Each conversation is rendered in full, as ``<turn>role<say>text</turn>`` per turn, and tokenized once. The renderer
tracks the character span of each assistant message and the tokenizer reports the span of each token. Both lists are
sorted, so two binary searches per turn find the tokens to include in the loss.

The three delimiters are registered as special tokens, so no token crosses a message boundary. Any delimiter or other
special token inside a message is reversibly escaped with a backslash after its first character, so message content
cannot open or close a turn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from roadrisk.llm.tokens import load_tokenizer
from roadrisk.operators.numbering import number_rows_per_group
from roadrisk.skew import LookupTable

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
TURNS_PER_PART = 2048

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>"

_TURN_PATTERN = re.compile(f"{OPEN}(.*?){SAY}(.*?){CLOSE}", re.DOTALL)
_CONVERSATIONS_PER_BATCH = 128
_ENCODED_SCHEMA = pa.schema(
    {
        "formatted": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


class ChatFormat:
    """A chat template and its tokenizer, which is broadcast to the executors.

    ``tokenizer_file`` is a local ``tiktoken`` rank file or ``tokenizers`` JSON file. It defaults to the byte-level BPE
    ranks in ``TOKENIZER_DIR``. The loss mask covers messages from ``loss_role``. With ``learn_close``, it also covers
    their end-of-turn tokens, so the model learns when to stop.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str | None = None,
        loss_role: str = "assistant",
        learn_close: bool = False,
    ):
        path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        tokenizer = load_tokenizer(path, [OPEN, SAY, CLOSE])
        escape_pattern = "|".join(
            rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
            for token in tokenizer.controls
        )
        self._control = re.compile(f"({escape_pattern})")
        self._escaped = re.compile(rf"({escape_pattern})\\")
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._loss_role = loss_role
        self._learn_close = learn_close

    def escape(self, text: str) -> str:
        return self._control.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def encode(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Render and tokenize (role, text) pairs, returning the formatted text, token ids and loss mask."""
        fragments, loss_spans, length = [], [], 0
        for role, text in turns:
            header = f"{OPEN}{self.escape(role)}{SAY}"
            body = self.escape(text)
            start = length + len(header)
            length = length + len(header) + len(body) + len(CLOSE)
            fragments += [header, body, CLOSE]
            if role == self._loss_role:
                loss_spans.append(
                    (start, length if self._learn_close else start + len(body))
                )
        formatted = "".join(fragments)
        input_ids, token_spans = self._tokenizer.value.encode(formatted)
        return (
            formatted,
            input_ids,
            overlap_mask(token_spans, np.array(loss_spans, np.int64).reshape(-1, 2)),
        )

    def decode(self, input_ids: np.ndarray) -> str:
        return self._tokenizer.value.decode(np.asarray(input_ids))

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into (role, text) pairs."""
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in _TURN_PATTERN.findall(formatted)
        ]

    def loss_texts(self, input_ids: np.ndarray, loss_mask: np.ndarray) -> list[str]:
        """Decode and unescape each contiguous run of tokens selected by ``loss_mask``."""
        run_bounds = np.flatnonzero(
            np.diff(loss_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        return [
            self.unescape(self.decode(input_ids[start:stop]))
            for start, stop in run_bounds
        ]


def overlap_mask(token_spans: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap any of ``spans``. Both inputs are sorted [start, end) intervals."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    starts = np.searchsorted(token_spans[:, 1], spans[:, 0], side="right")
    stops = np.searchsorted(token_spans[:, 0], spans[:, 1], side="left")
    size = len(token_spans) + 1
    return (
        np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
    ).cumsum()[:-1] > 0


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Encode each conversation as a row of ``conv_id``, ``part`` 0, ``formatted``, ``input_ids`` and ``loss_mask``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Conversations longer than
    ``part_turns`` turns are split into parts 0, 1, 2 and so on, which are encoded in parallel and have ``whole`` set to
    false. Splits fall on turn delimiters, so concatenating the parts' tokens gives exactly the tokens of the full
    conversation. Messages are never split or truncated.

    Null texts and roles become empty strings. Turns are sorted by number (nulls last), then by role and text, and are
    not deduplicated. Rows with a null ``conv_id`` are grouped into one conversation with a null id.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn = struct(col("turn").isNull().alias("unnumbered"), "turn", role, text)
    turns = turns.select(struct("conv_id").alias("conversation"), turn.alias("turn"))

    long_convs = LookupTable(
        turns.groupBy("conversation")
        .count()
        .where(col("count") > part_turns)
        .drop("count")
    )
    parts = long_convs.join(turns, ["conversation"], "left_anti")
    parts = parts.withColumns({"part": lit(0).cast("bigint"), "whole": lit(True)})
    if long_convs.count:
        order_by = ["turn", spark_partition_id()]
        numbered = number_rows_per_group(
            long_convs.join(turns, ["conversation"], "left_semi"),
            "conversation",
            order_by,
            "part",
        )
        split_parts = numbered.withColumns(
            {"part": floor(col("part") / part_turns), "whole": lit(False)}
        )
        parts = parts.unionByName(split_parts)
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    grouped = parts.groupBy("conversation.conv_id", "part", "whole").agg(sorted_turns)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CONVERSATIONS_PER_BATCH):
                chunk = batch.slice(start, _CONVERSATIONS_PER_BATCH)
                rows = [
                    chat_format.encode((t["role"], t["text"]) for t in conv)
                    for conv in chunk["turns"].to_pylist()
                ]
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*rows), _ENCODED_SCHEMA)
                ]
                keys = chunk.drop_columns("turns")
                yield pa.record_batch(
                    [*keys.columns, *columns],
                    [*keys.column_names, *_ENCODED_SCHEMA.names],
                )

    return grouped.mapInArrow(
        encode_batches,
        StructType(
            [*grouped.drop("turns").schema, *from_arrow_schema(_ENCODED_SCHEMA)]
        ),
    )
