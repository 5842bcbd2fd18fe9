"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language has a byte-level context tree. A byte is encoded in the longest context in which it was observed, plus an
escape cost for each longer context. Escapes use method C with exclusion (Moffat, 1990), and counts are not updated
during scoring. The predicted language is the one whose tree gives the shortest code length for the full text.

A *gram* is a byte n-gram: a byte and its context, packed into an integer with the last byte least significant.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when

from roadrisk.llm.batches import with_bounded_batches, reduce_segments, text_bytes
from roadrisk.llm.joins import with_group_totals
from roadrisk.session import checkpoint

UNDETERMINED = "und"
ORDER = 3
MODEL_GRAMS = 2_000_000

_BLOCK_BYTES = 1 << 20
_SPACES = int.from_bytes(b" " * 7)


@dataclass(frozen=True)
class _ContextLevel:
    """Code lengths in bits of the observed bytes and escapes for all contexts of one length. Keys are sorted."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A static PPM model of one language, built from counts of n-grams with ``order`` bytes of context."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            unique_grams, gram_idx = np.unique(
                _last_bytes(grams, length + 1), return_inverse=True
            )
            gram_counts = np.bincount(gram_idx, counts)
            contexts, context_idx, num_successors = np.unique(
                unique_grams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, gram_counts) + num_successors
            # An escape excludes the bytes observed in this context, so the next shorter context is renormalized over
            # the rest. The adjustment depends only on the escaped context, so it is included in the escape cost.
            if length:
                lower_level = self.levels[-1]
                excluded_probs = np.exp2(
                    -lower_level.gram_bits[
                        np.searchsorted(
                            lower_level.grams, _last_bytes(unique_grams, length)
                        )
                    ]
                )
            else:
                excluded_probs = np.full(len(unique_grams), 1 / 256)
            escape_bits = np.log2(
                totals / num_successors * (1 - np.bincount(context_idx, excluded_probs))
            )
            self.levels.append(
                _ContextLevel(
                    unique_grams,
                    np.log2(totals[context_idx] / gram_counts),
                    contexts,
                    escape_bits,
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(grams[pending], length + 1)
            gram_found, indices = _search_sorted_keys(level.grams, suffixes)
            bits[pending[gram_found]] += level.gram_bits[indices]
            pending = pending[~gram_found]
            context_found, indices = _search_sorted_keys(
                level.contexts, suffixes[~gram_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, bounds in _iter_ngram_blocks(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            gram_idx = encoded.indices.to_numpy().astype(np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[:, lang_idx] += reduce_segments(
                    np.add, tree.code_lengths(unique_grams)[gram_idx], bounds
                )
        return bits


def fit_language_model(
    docs: DataFrame, order: int = ORDER, model_grams: int = MODEL_GRAMS
) -> LanguageModel:
    """Fit a PPM model per ``lang`` on the full ``text`` of each row, using contexts of up to ``order`` bytes.

    Rows with a null language or a null or empty text are ignored, and rows are not deduplicated. The model is capped
    at ``model_grams`` n-grams; beyond that, those rarest within their language are pruned and fall back to escapes.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for grams, _ in _iter_ngram_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    unique_grams, counts = pc.value_counts(grams).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(unique_grams)),
                            "gram": unique_grams,
                            "count": counts,
                        }
                    )

    labelled = with_bounded_batches(
        docs.select(col("lang").cast("string"), "text").dropna()
    )
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = checkpoint(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    if counts.count() > model_grams:
        counts = with_group_totals(counts, ["lang"], ["gram"], total=F.sum("count"))
        counts = counts.orderBy(col("total") / col("count"), "lang", "gram").limit(
            model_grams
        )
    counts_table = counts.toArrow()
    trees = {}
    for lang in sorted(pc.unique(counts_table["lang"]).to_pylist()):
        lang_counts = counts_table.filter(pc.equal(counts_table["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row, based only on its full ``text``.

    The score is the predicted language's probability among the model's languages, and ties go to the name that sorts
    first. Texts that are null or have no letters get ``und``, score 0 and null ``bits_per_byte``, as do all texts if
    the model is empty. Null and duplicate ids are preserved, and other columns are ignored.
    """
    texts = with_bounded_batches(docs.select("doc_id", "text"))
    return texts.select("doc_id", _predict_language(model).alias("of")).select(
        "doc_id", "of.*"
    )


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep the rows whose ``text`` is in one of the model's languages, leaving all columns unchanged.

    A row is dropped if its text is null or has no letters, or if its predicted language scores below ``min_score`` or
    needs more than ``max_bits_per_byte`` (by default, if it cannot compress the text at all). An empty model drops only
    texts that are null or have no letters.
    """
    if not model.trees:
        return docs.filter(_has_letter())
    prediction = _predict_language(model)
    return with_bounded_batches(docs).filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
        undetermined = texts.is_null().to_numpy(zero_copy_only=False) | (
            not model.trees
        )
        min_bits = bits.min(axis=1)
        label_idx = np.where(undetermined, 0, bits.argmin(axis=1) + 1)
        fields = {
            "lang_pred": pa.array([UNDETERMINED, *model.trees]).take(label_idx),
            "score": pa.array(
                np.where(
                    undetermined, 0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
                )
            ),
            "bits_per_byte": pa.array(
                min_bits / pc.binary_length(texts).fill_null(1).to_numpy(),
                mask=undetermined,
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    predict_udf = arrow_udf(
        predict, "lang_pred string, score double, bits_per_byte double"
    )
    return predict_udf(when(_has_letter(), col("text")))


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of the n-grams ending at each byte, along with the text boundaries within each block.

    Block size is bounded regardless of text length. Each text is treated as left-padded with spaces.
    """
    data, offsets = text_bytes(texts)
    for start in range(0, len(data), _BLOCK_BYTES):
        stop = min(start + _BLOCK_BYTES, len(data))
        window = np.pad(data[max(start - order, 0) : stop], (max(order - start, 0), 0))
        grams = np.zeros(stop - start, np.int64)
        for shift in range(order + 1):
            grams <<= 8
            grams |= window[shift : shift + len(grams)]
        for prefix_len in range(1, order + 1):
            indices = offsets[:-1] + prefix_len - 1
            indices = (
                indices[(indices < offsets[1:]) & (indices >= start) & (indices < stop)]
                - start
            )
            grams[indices] = _last_bytes(
                _SPACES, order + 1 - prefix_len
            ) << 8 * prefix_len | _last_bytes(grams[indices], prefix_len)
        yield grams, np.clip(offsets, start, stop) - start


def _last_bytes(grams, count: int):
    return grams & (1 << 8 * count) - 1


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``queries`` in the sorted ``keys``, returning a match mask and the indices of the matching keys."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    found = keys[indices] == queries
    return found, indices[found]
