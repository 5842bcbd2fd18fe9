"""Benchmark decontamination using size-partitioned MinHash containment search.

A benchmark item embedded in a long document has very low Jaccard similarity to it, so the metric is *containment*: the
fraction of the item's shingles found in the document. Following Zhu, Nargesian, Pu and Miller (2016), sets are
partitioned by size and search parameters are tuned per partition. The sketches are bottom-k MinHash (Broder, 1997):

* An item's sketch is its ``k`` smallest shingle hashes, a uniform sample of its shingles. Each size partition uses the
  smallest ``k`` for which a contained item produces the required matches with high probability. Its *ceiling* is the
  maximum hash across its sketches.
* A document's sketch is all its hashes up to the highest ceiling among the partitions whose items it is large enough
  to contain. The sketch grows with the document, so short items remain detectable in long texts.

Candidate pairs with enough matches are verified against the exact shingle strings. Only built-in DataFrame functions
are used, and only candidate texts are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from roadrisk.functions.columns import pushdown_barrier, bind_once
from roadrisk.llm.joins import row_key, bloom_prefilter, bloom_anti_join
from roadrisk.session import checkpoint, repartition_small_input
from roadrisk.skew import LookupTable

# Sketches and items are broadcast up to this measured size. Larger tables use a salted shuffle join.
BROADCAST_BYTES = 64 << 20

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ContainmentSearch:
    """Containment search parameters.

    A document is contaminated if it contains at least ``percent`` percent of an item's distinct ``width``-word
    shingles. A pair becomes a candidate when its sketches share ``matches`` hashes (fewer for the smallest items). The
    false negative probability is at most ``miss`` for an item exactly at the threshold, and 0 if it is fully contained.
    """

    percent: int = 50
    width: int = 5
    matches: int = 2
    miss: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 <= self.miss < 1
            and self.width > 0
            and self.matches > 0
        ):
            raise ValueError(
                "percent must be in (0, 100] and miss in [0, 1), and width and matches must be positive"
            )

    def least_shared(self, item_size: int) -> int:
        return -(-self.percent * item_size // 100)

    def tune(self, min_size: int, max_size: int) -> tuple[int, int]:
        """Return the sketch size and required match count for items with ``min_size`` to ``max_size`` shingles."""
        min_matches = min(self.matches, self.least_shared(min_size))
        num_shared = max(self.percent * max_size // 100, min_matches)

        def false_negative_rate(k: int) -> float:
            combinations = (
                math.comb(num_shared, hits) * math.comb(max_size - num_shared, k - hits)
                for hits in range(min_matches)
            )
            return sum(combinations) / math.comb(max_size, k)

        return (
            next(
                k
                for k in range(min_matches, max_size + 1)
                if false_negative_rate(k) <= self.miss
            ),
            min_matches,
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each contaminated (``doc_id``, ``item_id``) pair with its exact ``containment``, from 0 to 1.

    Both inputs need a ``text`` column, which is used in full. Words are case-insensitive runs of letters and digits, so
    punctuation and formatting do not affect matching. A text shorter than the shingle width is a single shingle, so
    such an item only matches documents with exactly the same words. Null texts and texts with no words never match.
    Duplicate rows count once, null ids are preserved, and other columns are ignored.
    """
    return _find_verified_leaks(docs, items, search, broadcast_bytes).select(
        "document.doc_id", "item_id", "containment"
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``leaked_items`` count and maximum ``containment``.

    Both metrics are 0 for clean rows. Rows with the same id are each evaluated on their own text.
    See :func:`find_leaks`.
    """
    leaks = _find_verified_leaks(docs, items, search, BROADCAST_BYTES).groupBy(
        "document"
    )
    leak_stats = LookupTable(
        leaks.agg(
            count("*").alias("leaked_items"), F.max("containment").alias("containment")
        )
    )
    flagged = leak_stats.join(
        docs.select(_document_key().alias("document")),
        ["document"],
        "left",
        costly=True,
    ).fillna(0)
    contaminated = (col("leaked_items") > 0).alias("contaminated")
    return flagged.select(
        "document.doc_id", contaminated, "leaked_items", "containment"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch = ContainmentSearch()
) -> DataFrame:
    """Drop the rows flagged by :func:`flag_contaminated`, leaving the other rows and all columns unchanged."""
    return bloom_anti_join(
        docs,
        _document_key(),
        _find_verified_leaks(docs, items, search, BROADCAST_BYTES).select("document"),
    )


def _document_key() -> Column:
    return row_key("doc_id", "text")


def _words() -> Column:
    return array_remove(split(lower("text"), _NON_WORD_PATTERN), "")


def _transform_shingles(words: Column, width: int, combine) -> Column:
    """Apply ``combine`` to the words of each shingle, or return null if there are no words.

    ``combine`` must ignore nulls, because texts shorter than ``width`` are null-padded.
    """
    starts = when(
        F.size(words) > 0, sequence(lit(0), greatest(F.size(words) - width, lit(0)))
    )
    return transform(
        starts,
        lambda start: combine(*(get(words, start + offset) for offset in range(width))),
    )


def _shingle_texts(width: int) -> Column:
    return bind_once(
        _words(),
        lambda words: _transform_shingles(
            words, width, lambda *parts: concat_ws(" ", *parts)
        ),
    )


def _find_verified_leaks(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch, broadcast_bytes: int
) -> DataFrame:
    docs = repartition_small_input(docs.select("doc_id", "text"))
    hashes = bind_once(
        _words(), lambda words: _transform_shingles(words, search.width, xxhash64)
    )
    items = items.select("item_id", "text").distinct()
    items = checkpoint(
        items.select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            array_distinct(_shingle_texts(search.width)).alias("item_shingles"),
            sort_array(array_distinct(hashes)).alias("hashes"),
        )
    ).dropna(subset="hashes")
    candidates = checkpoint(_find_candidates(docs, items, search, broadcast_bytes))

    texts = bloom_prefilter(docs, _document_key(), candidates.select("document"))
    texts = texts.select(_document_key().alias("document"), "text").dropDuplicates(
        ["document"]
    )
    shingled = texts.join(candidates.hint("merge"), "document").withColumn(
        "shingles", _shingle_texts(search.width)
    )
    pairs = shingled.select("document", "shingles", explode("items").alias("item"))
    pairs = LookupTable(items.drop("hashes"), broadcast_bytes).join(
        pairs, ["item"], costly=True
    )
    intersection = array_intersect("shingles", "item_shingles")
    num_shared, item_size = (
        F.size(shingles).cast("bigint") for shingles in (intersection, "item_shingles")
    )
    overlaps = checkpoint(
        pairs.select(
            "document", "item_id", num_shared.alias("shared"), item_size.alias("size")
        )
    )
    leaks = overlaps.filter(100 * col("shared") >= search.percent * col("size"))
    return leaks.select(
        "document", "item_id", (col("shared") / col("size")).alias("containment")
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch, broadcast_bytes: int
) -> DataFrame:
    """Return each candidate ``document`` with the ``items`` whose sketches it matches."""
    size = F.size("hashes")
    items = items.select(
        "item", "hashes", floor(log2(size)).cast("int").alias("partition")
    )
    # Item sizes double with each partition, so this collects at most 31 rows.
    size_ranges = {
        row[0]: row[1:]
        for row in items.groupBy("partition").agg(F.min(size), F.max(size)).collect()
    }
    sketch_params = [
        search.tune(*size_ranges.get(partition, (1, 1)))
        for partition in range(max(size_ranges, default=0) + 1)
    ]
    sketch_size, min_matches = (
        get(lit(list(values)), "partition") for values in zip(*sketch_params)
    )
    sketch = explode(F.slice("hashes", 1, sketch_size)).alias("hash")
    sketches = LookupTable(
        items.select("item", "partition", min_matches.alias("required"), sketch),
        broadcast_bytes,
    )

    num_shingles = greatest(F.size("words") - search.width + 1, lit(1))
    ceilings = [
        when(
            num_shingles >= search.least_shared(size_ranges[partition][0]),
            lit(max_hash).cast("bigint"),
        )
        for partition, max_hash in sketches.rows.groupBy("partition")
        .agg(F.max("hash"))
        .collect()
    ]
    ceiling = array_max(array(lit(None).cast("bigint"), *ceilings)).alias("ceiling")
    doc_hashes = (
        docs.select(
            _document_key().alias("document"), pushdown_barrier(_words()).alias("words")
        )
        .select("document", "words", ceiling)
        .select(
            "document",
            "ceiling",
            explode(_transform_shingles(col("words"), search.width, xxhash64)).alias(
                "hash"
            ),
        )
    )
    hits = sketches.join(
        doc_hashes.filter(col("hash") <= col("ceiling")).drop("ceiling"), ["hash"]
    )
    match_counts = hits.groupBy("document", "item", "required").agg(
        count_distinct("hash").alias("matches")
    )
    candidates = match_counts.filter(col("matches") >= col("required"))
    return candidates.groupBy("document").agg(collect_list("item").alias("items"))
