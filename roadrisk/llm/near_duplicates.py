"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Standard banding computes separate minhashes for every hash table. Here each document has only ``m`` *half keys*, and
every pair of them forms the key of one table, so ``m * (m - 1) / 2`` tables need about the square root of the usual
number of minhashes. Documents that share a bucket in any table are candidates, and every match is verified against the
full shingle sets.

Candidate pairs are never materialised, because a bucket may be huge. They are verified in bounded *tiles* instead:

1. Identical sets are linked immediately and deduplicated to one representative.
2. Each candidate is assigned to the *primary group* (``home``) of the most central document in any of its buckets.
   Each group is split into tiles with that centre replicated to all of them, so a group of any size is connected in
   one linear pass.
3. A bucket is resolved if its members shared a tile or are already linked. Members of unresolved buckets are pruned if
   too many of their shingles are unique to them, which filters out texts that only share a passage.
4. The remaining candidates are compared block by block. This is the only step that can scale superlinearly, which
   happens when very many texts fall just below the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from roadrisk.functions.columns import pushdown_barrier
from roadrisk.llm.batches import with_bounded_batches, make_text_udf
from roadrisk.llm.joins import bloom_prefilter, with_group_totals, bloom_anti_join
from roadrisk.llm.shingles import (
    count_shingle_frequencies,
    fingerprints,
    half_band_keys,
    link_sets,
    shingle_sets,
)
from roadrisk.operators.components import connected_components
from roadrisk.session import checkpoint, materialise
from roadrisk.skew import salted_join

BLOCK_SHINGLES = 1 << 18

# Per-document overhead added to the shingle count when sizing blocks. Bounds the number of short texts in a block.
_DOCUMENT_WEIGHT = 512

# Document ids may not be unique, so a shingle set is keyed by both id and fingerprint.
_SET_KEY = ["doc_id", "fingerprint"]


@dataclass(frozen=True)
class MinHashBanding:
    """LSH parameters for matching sets of ``width``-word shingles at a Jaccard similarity of at least ``percent``.

    Each half key combines ``rows`` minhashes. The number of half keys is the smallest for which a pair exactly at the
    threshold has a false negative probability of at most ``miss``; more similar pairs are missed far less often.
    """

    percent: int = 80
    width: int = 5
    rows: int = 4
    miss: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.miss < 1
            and self.width > 0
            and self.rows > 0
        ):
            raise ValueError(
                "percent must be in (0, 100] and miss in (0, 1), and width and rows must be positive"
            )

    @property
    def halves(self) -> int:
        p_match = (self.percent / 100) ** self.rows
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1) <= self.miss
        )


def near_duplicate_groups(
    docs: DataFrame,
    banding: MinHashBanding = MinHashBanding(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and a ``kept`` flag for each row.

    Texts are never truncated. Null and blank texts have no shingles and match nothing. Rows with a null id also match
    nothing; they get a null component and are kept. Rows that share an id are treated as one document, which matches
    whatever any of them matches. Other columns are ignored. Each task compares about one to two times
    ``block_shingles`` shingles at once.
    """
    docs = with_bounded_batches(docs.select("doc_id", "text"))
    signatures = checkpoint(_compute_signatures(docs, banding))
    valid = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    valid = valid.withColumn("signature", xxhash64("halves", "n_shingles"))

    exact_duplicates = with_group_totals(
        valid.select(*_SET_KEY, "signature").distinct(),
        ["fingerprint", "signature"],
        ["doc_id"],
        having=F.count("*") > 1,
        anchor=F.min("doc_id"),
    )
    distinct_sets = valid.groupBy("fingerprint", "n_shingles", "halves").agg(
        F.min("doc_id").alias("doc_id")
    )
    candidates = checkpoint(_find_candidates(distinct_sets))
    verified = materialise(
        _verify_primary_groups(
            candidates,
            _candidate_shingle_sets(candidates, docs, banding),
            banding,
            block_shingles,
        )
    )
    edge_dfs = [
        exact_duplicates,
        verified,
        *_verify_unresolved_buckets(verified, banding, block_shingles),
    ]

    edges = reduce(DataFrame.union, (df.select("doc_id", "anchor") for df in edge_dfs))
    components = connected_components(edges.toDF("src", "dst")).withColumnRenamed(
        "node", "doc_id"
    )
    component = coalesce("component", "doc_id")
    labelled = salted_join(
        signatures.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, banding: MinHashBanding = MinHashBanding()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`, preserving all columns.

    Ties on id are broken by the lexicographically smallest text. All rows with a null id are kept.
    """
    id_counts = (
        near_duplicate_groups(docs, banding)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = checkpoint(id_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = bloom_anti_join(docs, col("doc_id"), duplicates.select("doc_id"))
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.count():
        return unique_docs
    min_text_row = min_by(struct("*"), struct(col("text").isNull(), "text")).alias(
        "row"
    )
    deduplicated = (
        bloom_prefilter(docs, col("doc_id"), repeated_ids)
        .groupBy("doc_id")
        .agg(min_text_row)
    )
    return unique_docs.union(
        deduplicated.join(repeated_ids.hint("merge"), "doc_id", "left_semi").select(
            "row.*"
        )
    )


def _compute_signatures(docs: DataFrame, banding: MinHashBanding) -> DataFrame:
    n_half_keys = banding.halves

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, banding.width)
        keys = half_band_keys(shingles, offsets, n_half_keys, banding.rows)
        key_lists = pa.ListArray.from_arrays(
            range(0, keys.size + 1, n_half_keys), keys.ravel()
        )
        fields = [
            offsets[1:] - offsets[:-1],
            fingerprints(shingles, offsets),
            key_lists,
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_shingles", "fingerprint", "halves"]
        )

    signature_udf = make_text_udf(
        compute_batch_signatures,
        "n_shingles bigint, fingerprint bigint, halves array<bigint>",
    )
    return docs.select("doc_id", signature_udf("text").alias("set")).select(
        "doc_id", "set.*"
    )


def _find_candidates(sets: DataFrame) -> DataFrame:
    """Return the sets that share an LSH bucket with another, with their ``buckets`` and primary group (``home``)."""
    member_cols = [*_SET_KEY, "n_shingles"]
    is_shared = F.count("*") > 1

    # A table key can only collide if both half keys do, so a text with no shared half keys generates none. Each shared
    # half key is replaced by the minimum fingerprint among its sets. This can only merge buckets, and it collapses the
    # hundreds of tables in which the same group of duplicates would collide into a few.
    half_keys = sets.select(*member_cols, explode("halves").alias("half"))
    half_keys = with_group_totals(
        half_keys,
        ["half"],
        _SET_KEY,
        is_shared,
        name=F.min("fingerprint"),
        held=F.count("*"),
    )
    colliding_sets = half_keys.groupBy(*member_cols).agg(
        sort_array(collect_list("name")).alias("names"),
        F.sum("held").alias("centrality"),
    )

    def hash_key_pairs(first: Column, position: Column) -> Column:
        return transform(
            F.slice("names", position + 2, size("names")),
            lambda second: xxhash64(first, second),
        )

    table_keys = array_distinct(flatten(transform("names", hash_key_pairs)))
    entries = checkpoint(colliding_sets).select(
        *member_cols, "centrality", explode(table_keys).alias("bucket")
    )
    entries = with_group_totals(
        entries,
        ["bucket"],
        _SET_KEY,
        is_shared,
        centre=F.max(struct("centrality", *_SET_KEY)),
    )
    return entries.groupBy(*member_cols).agg(
        collect_list("bucket").alias("buckets"), F.max("centre").alias("home")
    )


def _candidate_shingle_sets(
    candidates: DataFrame, docs: DataFrame, banding: MinHashBanding
) -> DataFrame:
    """Return the deduplicated full shingle sets of all candidates.

    Other texts are only re-shingled and shuffled on a rare Bloom filter false positive.
    """

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, banding.width)
        fields = [
            fingerprints(shingles, offsets),
            pa.ListArray.from_arrays(offsets, shingles.view("int64")),
        ]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "shingles"])

    shingle_udf = make_text_udf(
        build_shingle_sets, "fingerprint bigint, shingles array<bigint>"
    )
    texts = bloom_prefilter(docs, col("doc_id"), candidates.select("doc_id"))
    sets = texts.select("doc_id", pushdown_barrier(shingle_udf("text")).alias("set"))
    return sets.select("doc_id", "set.*").dropDuplicates(_SET_KEY)


def _blocks(block_shingles: int, condition: Column | None = None) -> Column:
    """Return the number of blocks needed for a group's sets, optionally filtered by ``condition``."""
    weight = col("n_shingles") + _DOCUMENT_WEIGHT
    return ceil(
        F.sum(weight if condition is None else when(condition, weight)) / block_shingles
    )


def _block_id(blocks: Column) -> Column:
    return pmod(col("fingerprint"), blocks)


def _verify_primary_groups(
    candidates: DataFrame, sets: DataFrame, banding: MinHashBanding, block_shingles: int
) -> DataFrame:
    """Verify candidates within each primary group, adding ``shingles``, ``block`` and the ``anchor`` they link to.

    The anchor is the group's centre for every candidate connected to it within its tile.
    """
    members = with_group_totals(
        candidates, ["home"], _SET_KEY, blocks=_blocks(block_shingles)
    )
    members = members.withColumn("block", _block_id(col("blocks"))).drop("blocks")
    groups = candidates.groupBy("home").agg(
        sequence(lit(0), _blocks(block_shingles) - 1).alias("blocks")
    )
    centres = groups.select(
        "home.doc_id", "home.fingerprint", "home", explode("blocks").alias("block")
    )
    tile_rows = members.unionByName(centres, allowMissingColumns=True).join(
        sets.hint("merge"), _SET_KEY
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.take(pc.sort_indices(tile["buckets"].is_valid()))
        return _with_anchors(tile, banding.percent)[1:]

    schema = tile_rows.withColumn("anchor", col("doc_id")).schema
    return tile_rows.groupBy("home", "block").applyInArrow(verify_tile, schema)


def _verify_unresolved_buckets(
    verified: DataFrame, banding: MinHashBanding, block_shingles: int
) -> list[DataFrame]:
    """Return the edges missed by :func:`_verify_primary_groups`, as a list of zero or one DataFrames.

    All members of an unresolved bucket are assigned to one *comparison group* (``meeting``), keyed by the most central
    of their primary groups.
    """
    tile = xxhash64("home", "block").alias("tile")
    entries = verified.select(
        *_SET_KEY, "home", tile, "anchor", explode("buckets").alias("bucket")
    )
    is_unresolved = (F.min("tile") != F.max("tile")) & (
        F.min("anchor") != F.max("anchor")
    )
    entries = with_group_totals(
        entries, ["bucket"], _SET_KEY, is_unresolved, meeting=F.max("home")["doc_id"]
    )
    pending = entries.groupBy(*_SET_KEY).agg(collect_set("meeting").alias("meetings"))
    pending = checkpoint(
        pending.join(
            verified.select(*_SET_KEY, "anchor", "n_shingles", "shingles").hint(
                "merge"
            ),
            _SET_KEY,
        )
    )
    if pending.isEmpty():
        return []
    tile_rows = _seat_meetings(
        checkpoint(_prune_isolated_sets(pending, banding.percent)), block_shingles
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _with_anchors(tile, banding.percent).select(["doc_id", "anchor"])

    return [
        tile_rows.groupBy("tile").applyInArrow(
            verify_tile, verified.select("doc_id", "anchor").schema
        )
    ]


def _seat_meetings(waiting: DataFrame, block_shingles: int) -> DataFrame:
    """Split each comparison group into blocks and assign a ``tile`` to every block pair that may yield a new edge.

    A group's *core* sets are already linked to its centre, so core blocks need not be compared with each other. They
    are numbered after the non-core (``loose``) blocks.
    """
    in_core = col("anchor") == col("meeting")
    members = with_group_totals(
        waiting.withColumn("meeting", explode("meetings")).drop("meetings"),
        ["meeting"],
        _SET_KEY,
        having=bool_or(~in_core) & (F.count("*") > 1),
        loose=_blocks(block_shingles, ~in_core),
        core=coalesce(_blocks(block_shingles, in_core), lit(0)),
    )
    n_non_core, n_core = col("loose"), col("core")
    block_id = when(in_core, n_non_core + _block_id(n_core)).otherwise(
        _block_id(n_non_core)
    )
    paired_blocks = sequence(
        lit(0), when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1
    )
    tile_rows = members.withColumn("other", explode(paired_blocks))
    tile = xxhash64("meeting", least(block_id, "other"), greatest(block_id, "other"))
    return tile_rows.select("doc_id", "shingles", tile.alias("tile"))


def _prune_isolated_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Drop sets that cannot reach the similarity threshold because too many of their shingles occur in no other set."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, first_rows, counts = count_shingle_frequencies(batch["shingles"])
            yield pa.record_batch(
                {
                    "shingle": shingles,
                    "holder": batch["holder"].take(first_rows),
                    "holders": counts,
                }
            )

    set_id = xxhash64(*_SET_KEY)
    keyed_sets = sets.select(set_id.alias("holder"), "shingles")
    batch_counts = keyed_sets.mapInArrow(
        count_shingles, "shingle bigint, holder bigint, holders bigint"
    )
    doc_freqs = batch_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("holder").alias("holder")
    )
    unique_counts = doc_freqs.filter(col("holders") == 1).groupBy("holder").count()
    too_many_unique = 100 * col("count") > (100 - percent) * col("n_shingles")
    return sets.join(
        unique_counts.hint("merge"),
        [set_id == col("holder"), too_many_unique],
        "left_anti",
    )


def _with_anchors(tile: pa.Table, percent: int) -> pa.Table:
    return tile.append_column(
        "anchor",
        tile["doc_id"].take(link_sets(tile["shingles"].combine_chunks(), percent)),
    )
