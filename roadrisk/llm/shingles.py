"""Task-local operations on word shingle sets: shingling, MinHash signatures and exact Jaccard comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadrisk.llm.batches import hash_strings, reduce_segments, mix_hash64, split_words
from roadrisk.operators.components import local_connected_components

WHITESPACE = b" \t\n\v\f\r"

_MATRIX_CELLS = 1 << 21


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text as a flat array, and the offsets that delimit the texts.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words produces a
    single shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts), WHITESPACE)
    num_words = len(words.ids)
    hashes = np.pad(hash_strings(words.vocabulary)[words.ids], (0, shingle_size))
    words_remaining = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        num_words
    )
    shingles = np.zeros(num_words, np.uint64)
    for position, multiplier in enumerate(_hash_multipliers(shingle_size)):
        shingles += (
            hashes[position : position + num_words]
            * multiplier
            * (words_remaining > position)
        )
    shingles = mix_hash64(shingles)

    is_distinct = np.zeros(num_words, bool)
    set_sizes = np.zeros(len(texts), np.int64)
    for text_idx in np.flatnonzero(np.diff(words.bounds)):
        start = words.bounds[text_idx]
        stop = max(words.bounds[text_idx + 1] - shingle_size + 1, start + 1)
        text_shingles = shingles[start:stop]
        text_shingles.sort()
        is_distinct[start], is_distinct[start + 1 : stop] = (
            True,
            text_shingles[1:] != text_shingles[:-1],
        )
        set_sizes[text_idx] = np.count_nonzero(is_distinct[start:stop])
    return shingles[is_distinct], np.append(0, set_sizes.cumsum())


def fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-independent hash of each shingle set."""
    return reduce_segments(np.add, shingles, offsets).view(np.int64)


def half_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, halves: int, rows: int
) -> np.ndarray:
    """Return ``halves`` LSH half-band keys per set, each combining a disjoint group of ``rows`` MinHash values."""
    minhashes = [
        reduce_segments(np.minimum, shingles * factor, offsets)
        for factor in _hash_multipliers(halves * rows)
    ]
    return (
        mix_hash64(np.array(minhashes))
        .reshape(halves, rows, -1)
        .sum(axis=1)
        .T.copy()
        .view(np.int64)
    )


def count_shingle_frequencies(
    sets: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, the index of the first set containing each, and their document frequencies."""
    shingles, first_indices, frequencies = np.unique(
        sets.flatten().to_numpy(), return_index=True, return_counts=True
    )
    return shingles, pc.list_parent_indices(sets).to_numpy()[first_indices], frequencies


def link_sets(sets: pa.ListArray, threshold_percent: int) -> np.ndarray:
    """Label each set with the lowest set index in its connected component.

    Two sets are connected if their Jaccard similarity is at least ``threshold_percent``. Intersection sizes are
    computed by matrix multiplication over the shingles that occur more than once, in chunks to bound memory use.
    """
    set_ids = pc.list_parent_indices(sets).to_numpy()
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    shingle_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    set_ids = set_ids[is_shared[shingle_ids]]
    columns = (is_shared.cumsum() - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    chunk_size = _MATRIX_CELLS // len(sets) + 1
    for start in range(0, np.count_nonzero(is_shared), chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros((len(sets), columns[in_chunk].max() - start + 1), np.float32)
        matrix[set_ids[in_chunk], columns[in_chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    is_similar = 100 * intersections >= threshold_percent * (
        sizes[:, None] + sizes - intersections
    )
    return local_connected_components(len(sets), *np.nonzero(np.triu(is_similar, 1)))


def _hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which permutes the 64-bit integers."""
    return mix_hash64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
