"""Helpers for processing Arrow text batches in size-bounded slices within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from roadrisk.session import repartition_small_input

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_bounded_batches(df: DataFrame) -> DataFrame:
    """Prepare large texts for Python UDFs by repartitioning small inputs and capping the Arrow batch size in bytes.

    Spark's default batches hold tens of megabytes of text, and each task keeps several off-heap copies.
    The cap is a session-level config and is not overridden if the user has already set it.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    return repartition_small_input(df)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``func`` on slices of about ``SLICE_BYTES``, without ever splitting a text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in _iter_slices(texts)]
        )

    return arrow_udf(apply_to_slices, return_type)


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        texts[start:stop] for start, stop in pairwise([0, *split_indices, len(texts)])
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their boundary offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of a text batch. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split ``texts`` on runs of the ASCII ``separators``. Byte offsets refer to the :func:`text_bytes` buffer."""
    data, offsets = text_bytes(texts)
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(code not in separators for code in range(256))),
        bool,
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(ends - starts))),
        pa.py_buffer(data[in_word]),
    ]
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute 64-bit hashes that are deterministic across processes."""
    return pd.util.hash_array(
        strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    return pd.util.hash_array(values.ravel()).reshape(values.shape)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment delimited by ``bounds``, which must cover all of ``values``. Empty segments yield 0."""
    non_empty = np.diff(bounds) > 0
    result = np.zeros(len(non_empty), values.dtype)
    result[non_empty] = ufunc.reduceat(values, bounds[:-1][non_empty])
    return result
