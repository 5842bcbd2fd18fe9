"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001).

A source with a sampling rate of 1.4 includes each document once, and a second time with probability 0.4. Independent
Bernoulli draws would only meet the target word count in expectation. Instead, documents are paired and expected word
count is randomly transferred between them until one has probability 0 or 1. Each transfer preserves the pair's total
and both documents' expectations.

Each leaf of a reduction tree rounds a bounded subset of a source and passes its one remaining fractional document to
its parent. The last document at the root is rounded to the nearest integer, so a source deviates from its target by at
most half a document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadrisk.operators.numbering import number_rows
from roadrisk.session import checkpoint, repartition_small_input
from roadrisk.skew import LookupTable

MAX_COPIES = 3
FAN_IN = 8192

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` by cycling through ``pattern``, in code point order, nulls last."""
    ranked = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank", start=0
    )
    index = (col("rank") % len(pattern)).cast("int")
    return ranked.select(
        "source", get(lit([float(weight) for weight in pattern]), index).alias("weight")
    )


class SourceMixer:
    """Resample documents so that per-source word counts follow ``weights`` (``source``, ``weight``).

    The total target is ``budget`` times the corpus word count. Each source's target is capped at ``max_copies`` times
    its word count, and the excess is redistributed by weight among sources with spare capacity. Each tree node
    processes about ``fan_in`` documents. The result depends on the rows and ``seed``, but not on row order or
    partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and multiple weights for a
    source are summed. Null and blank texts have size 0 and are never sampled. Rows with the same id (including null),
    source and text are sampled together as one larger document.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_copies: int = MAX_COPIES,
        seed: int = 0,
        fan_in: int = FAN_IN,
    ):
        if fan_in < 2 or budget < 0:
            raise ValueError(
                "fan_in must be at least 2, and budget must not be negative"
            )
        self._docs = docs
        word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
            "bigint"
        )
        texts = repartition_small_input(docs.select("doc_id", "source", "text"))
        doc_sizes = texts.select(
            _identity().alias("document"), word_count.alias("size")
        )
        units = checkpoint(
            doc_sizes.groupBy("document", "size").agg(count("*").alias("repeats"))
        )
        units = units.withColumns(
            {
                "group": _null_safe_join_key(col("document.source")),
                "words": col("size") * col("repeats"),
            }
        )
        targets = LookupTable(
            _source_targets(units, weights, budget, max_copies, fan_in)
        )

        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
        doc_hash = xxhash64(lit(seed), "document")
        unrounded = targets.join(units, ["group"]).withColumns(
            {
                "whole": floor(rate),
                "chance": rate % 1,
                "ticket": doc_hash,
                "node": pmod(doc_hash, col("leaves")),
            }
        )
        max_leaves = targets.rows.agg(F.max("leaves")).first()[0] or 1
        rounded = _round_hierarchically(unrounded.drop("group"), max_leaves, fan_in)
        self._units = rounded.withColumn(
            "copies", (col("whole") + col("chance")).cast("int")
        )

    def decisions(self) -> DataFrame:
        """Return the sampling decision for each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.
        """
        rows = _replicate_rows(self._units, col("repeats"))
        sampled_words = (col("size") * col("copies")).alias("taken")
        return rows.select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "document.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, once per sampled copy."""
        packed = self._docs.select(
            struct("*").alias("row"), _identity().alias("document")
        )
        sampled = LookupTable(
            self._units.filter(col("copies") > 0).select("document", "copies")
        ).join(packed, ["document"])
        return sampled.select(inline(array_repeat("row", col("copies"))))


def pivotal_round(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most one of ``probs`` to 0 or 1, preserving each expectation and the size-weighted sum."""
    probs = probs.copy()
    fractional = np.flatnonzero((probs > 0) & (probs < 1))
    while len(fractional) > 1:
        left, right = fractional[:-1:2], fractional[1::2]
        left_mass = probs[left] * sizes[left]
        total = left_mass + probs[right] * sizes[right]
        upper = np.minimum(sizes[left], total)
        lower = np.maximum(total - sizes[right], 0)
        left_wins = rng.random(len(left)) * (upper - lower) < left_mass - lower
        winner = np.where(left_wins, left, right)
        loser = np.where(left_wins, right, left)
        winner_mass = np.minimum(sizes[winner], total)
        probs[winner], probs[loser] = winner_mass / sizes[winner], np.minimum(
            (total - winner_mass) / sizes[loser], 1
        )
        fractional = fractional[(probs[fractional] > 0) & (probs[fractional] < 1)]
    return probs


def _identity() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def _null_safe_join_key(source: Column) -> Column:
    """Wrap ``source`` in a struct so that nulls match in an equi-join."""
    return struct(source.alias("source"))


def _replicate_rows(
    rows: DataFrame, n_copies: Column, chunk_size: int = 1 << 16
) -> DataFrame:
    """Repeat each row ``n_copies`` times, exploding in chunks to keep array sizes bounded."""
    chunks = rows.withColumn(
        "_done", explode(sequence(lit(0), n_copies - 1, lit(chunk_size)))
    )
    copy_index = explode(
        sequence(lit(1), least(n_copies - col("_done"), lit(chunk_size)))
    )
    return chunks.withColumn("_done", copy_index).drop("_done")


def _source_targets(
    units: DataFrame, weights: DataFrame, budget: float, max_copies: int, fan_in: int
) -> DataFrame:
    """Compute each source's size, target word count and number of leaves.

    Uses water-filling: the words per unit of weight start at 0 and increase until the sources with spare capacity
    absorb the remaining budget.
    """
    n_leaves = ceil(count("*") / fan_in).alias("leaves")
    sizes = units.groupBy("group").agg(F.sum("words").alias("source_size"), n_leaves)
    source_weights = weights.filter(col("weight") > 0).groupBy(
        _null_safe_join_key(col("source")).alias("group")
    )
    source_weights = source_weights.agg(
        F.sum(col("weight").cast("decimal(38, 18)")).alias("weight")
    )
    sources = checkpoint(
        sizes.join(source_weights, "group", "left").fillna({"weight": 0})
    )

    capacity = col("source_size") * max_copies
    weight = col("weight").cast("double")
    level = 0.0
    while True:
        is_capped = weight * level > capacity
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "group",
                "source_size",
                "leaves",
                least(weight * level, capacity).alias("target"),
            )
        level = next_level


def _round_hierarchically(rows: DataFrame, n_leaves: int, fan_in: int) -> DataFrame:
    """Round every ``chance`` to 0 or 1 by tree reduction. Each row starts in the leaf given by its ``node``."""
    is_fractional = (col("chance") > 0) & (col("chance") < 1)
    resolved, width = [], n_leaves * fan_in
    while width > 1:
        nodes = rows.withColumn("source", col("document.source"))
        rounded = checkpoint(
            nodes.groupBy("source", "node").applyInArrow(_round_node, nodes.schema)
        )
        resolved.append(rounded.filter(~is_fractional))
        # Rehash ``ticket`` so that each level's random draws are independent of the levels below.
        parent_cols = {
            "node": floor(col("node") / fan_in),
            "ticket": xxhash64("ticket"),
        }
        rows = rounded.filter(is_fractional).withColumns(parent_cols)
        width = math.ceil(width / fan_in)
    return reduce(
        DataFrame.unionByName, resolved, rows.withColumn("chance", F.round("chance"))
    )


def _round_node(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("ticket")
    rng = np.random.default_rng(rows["ticket"][0].as_py() % (1 << 64))
    probs = pivotal_round(rows["chance"].to_numpy(), rows["words"].to_numpy(), rng)
    return rows.set_column(
        rows.schema.get_field_index("chance"), "chance", pa.array(probs)
    )
