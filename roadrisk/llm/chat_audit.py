"""Round-trip decoding of tokenized conversations to check for data loss and incorrect loss masks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadrisk.llm.chat import ChatFormat
from roadrisk.session import checkpoint

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, loss_tokens bigint"
)
_PART_SCHEMA = "part bigint, input_ids array<int>, loss_mask array<boolean>"
_ROWS_PER_BATCH = 1024


def conversation_digests(formatted: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Compute counts and SHA-256 digests for each conversation using only its ``input_ids`` and ``loss_mask``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes all text
    selected by the loss mask. Both use unescaped text. Character counts are in code points.

    Single-row conversations need no shuffle. Multi-part conversations are shuffled because hashing is sequential:
    their parts are streamed in order through a single task, one at a time.
    """
    digest_schema = StructType.fromDDL(_DIGEST_SCHEMA)
    combined_schema = StructType.fromDDL(f"{_DIGEST_SCHEMA}, {_PART_SCHEMA}")
    arrow_schema = to_arrow_schema(combined_schema)

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for part in zip(batch["conv_id"], batch["input_ids"], batch["loss_mask"])
        )
        rows = (
            _digest(conv_id, group, chat_format)
            for conv_id, group in groupby(parts, lambda part: part[0].as_py())
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    def digest_unsplit_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from compute_digests([batch.filter(batch["whole"])])
            parts = pa.table(batch.filter(pc.invert(batch["whole"]))).drop_columns(
                "whole"
            )
            yield from pa.concat_tables(
                [arrow_schema.empty_table(), parts], promote_options="default"
            ).to_batches()

    tokens = formatted.select(
        col("conv_id").cast("bigint"), "whole", "part", "input_ids", "loss_mask"
    )
    first_pass = checkpoint(
        tokens.mapInArrow(digest_unsplit_conversations, combined_schema)
    )
    parts = (
        first_pass.dropna(subset="part")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        first_pass.where(col("part").isNull())
        .union(parts.mapInArrow(compute_digests, combined_schema))
        .select(*digest_schema.names)
    )


def _digest(
    conv_id: int | None, parts: Iterator[tuple], chat_format: ChatFormat
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens"), 0
    )
    for _, *list_scalars in parts:
        input_ids, loss_mask = (
            scalar.values.to_numpy(zero_copy_only=False) for scalar in list_scalars
        )
        text = chat_format.decode(input_ids)
        loss_text = "".join(chat_format.loss_texts(input_ids, loss_mask))
        turns = chat_format.turns(text)
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        for name, increment in zip(
            counts,
            (len(turns), len(loss_text), len(text), len(input_ids), loss_mask.sum()),
        ):
            counts[name] += int(increment)
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
