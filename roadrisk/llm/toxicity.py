"""Toxic passage detection using maximal-scoring segments.

Each word is scored by the log-odds that it comes from toxic rather than clean text, smoothed by a Dirichlet prior
(Monroe, Colaresi and Quinn, 2008). Neutral words score slightly below zero, so a passage ends where toxic terms become
sparse. One linear scan finds all maximal segments of a text (Ruzzo and Tompa, 1999).

Long clean texts can reach high scores by chance. Under the extreme-value statistics of Karlin and Altschul (1990),
``n`` clean words are expected to contain ``K * n * exp(-score)`` segments that reach a given score, since the scores
are natural log-odds. This is a passage's *E-value*, with ``K`` fitted on clean texts. A text's evidence score is the
sum of ``-log(E)`` over its significant passages, and logistic regression calibrates it to a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    exp,
    explode,
    greatest,
    inline,
    lit,
    log,
    log1p,
    max_by,
    struct,
    substring,
    transform,
    when,
)

from roadrisk.llm.batches import (
    Words,
    hash_strings,
    with_bounded_batches,
    mix_hash64,
    split_words,
    text_bytes,
    make_text_udf,
)
from roadrisk.llm.learning import (
    SAMPLE_SIZE,
    fit_lasso_logistic,
    sample_labelled_texts,
    log_odds_to_probability,
)
from roadrisk.session import checkpoint
from roadrisk.skew import LookupTable

LEXICON_TERMS = 100_000

# A term is either a whole word followed by this end marker, or a stem (prefix) of one of these lengths.
_WORD_END = "$"
_STEM_LENGTHS = range(3, 9)

# Minimum log-likelihood ratio. This value is rarely reached by chance among 100,000 terms.
_MIN_SUPPORT = 12.0
# Minimum toxic-to-clean frequency ratio. Weaker associations reflect topic or language rather than abuse.
_MIN_RATIO = 8.0

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
_SCAN_SCHEMA = (
    "words bigint, segments array<struct<start: bigint, end: bigint, log_odds: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of discriminative terms, with ``other`` as the default. A word takes its highest matching term score."""

    log_odds: dict[str, float]
    other: float

    def scores(self, vocabulary: pa.Array) -> np.ndarray:
        terms = pa.array(list(self.log_odds), vocabulary.type)
        term_scores = np.array([*self.log_odds.values(), self.other])
        end_marker = pa.scalar(_WORD_END, vocabulary.type)
        separator = pa.scalar("", vocabulary.type)
        candidates = [pc.binary_join_element_wise(vocabulary, end_marker, separator)]
        candidates += [
            pc.utf8_slice_codeunits(vocabulary, 0, length) for length in _STEM_LENGTHS
        ]
        term_indices = (
            pc.index_in(pa.concat_arrays(candidates), terms)
            .fill_null(len(terms))
            .to_numpy()
        )
        return (
            term_scores[term_indices]
            .reshape(len(candidates), len(vocabulary))
            .max(axis=0)
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance_per_word: float
    significance: float
    intercept: float
    slope: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    prior: float = 2.0,
    significance: float = 0.05,
    lexicon_terms: int = LEXICON_TERMS,
) -> ToxicityModel:
    """Fit a model on the full ``text`` of at most ``sample_size`` documents with a ``toxic`` label in ``labels``.

    ``prior`` is the pseudocount per term, split between the classes in proportion to their sizes. ``significance`` is
    the maximum E-value of a significant passage. The lexicon is limited to ``lexicon_terms`` terms. Null and duplicate
    labels are handled as in :func:`sample_labelled_texts`. If only one class is present, the model detects no passages
    and scores every text at the smoothed base rate, which is 0.5 when there are no labels.
    """
    sample_df = with_bounded_batches(
        checkpoint(sample_labelled_texts(docs, labels, "toxic", sample_size))
    )
    lexicon = _fit_lexicon(sample_df, prior, lexicon_terms)
    scanned_df = checkpoint(_scan_documents(sample_df, lexicon, "doc_id", "label"))

    # Maximum-likelihood estimate of K, assuming the top score of a clean text follows a Gumbel distribution.
    max_score = coalesce(array_max("segments.log_odds"), lit(0.0))
    clean_df = scanned_df.filter((col("label") == 0) & (col("words") > 0))
    exposures = (
        clean_df.select(col("words") * exp(-max_score)).toArrow().column(0).to_pylist()
    )
    chance_per_word = (len(exposures) + 1) / (math.fsum(exposures) + 1)

    evidence = _evidence_score(chance_per_word, significance).alias("evidence")
    calibration_table = (
        scanned_df.select("doc_id", "label", evidence).toArrow().sort_by("doc_id")
    )
    intercept, (slope,) = fit_lasso_logistic(
        np.log1p(calibration_table["evidence"].to_numpy())[:, None],
        calibration_table["label"].to_numpy(),
        penalty=0.5,
    )
    return ToxicityModel(
        lexicon, chance_per_word, significance, intercept, float(slope)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and all significant ``passages`` for each row.

    Each row is scored only on its own full ``text``. A passage has ``start`` and ``end`` (zero-based code point
    offsets, end exclusive), ``log_odds`` and ``e_value``. Null and empty texts have no passages and get the same score
    as any other text without evidence. Null and duplicate ids are passed through, and other columns are ignored.
    """
    scanned_df = _scan_documents(
        with_bounded_batches(docs.select("doc_id", "text")), model.lexicon, "doc_id"
    )
    evidence = _evidence_score(model.chance_per_word, model.significance)

    def with_e_value(segment: Column) -> Column:
        return segment.withField(
            "e_value",
            exp(-_neg_log_e_value(segment["log_odds"], model.chance_per_word)),
        )

    scored_segments = transform("segments", with_e_value)
    return scanned_df.select(
        "doc_id",
        log_odds_to_probability(model.intercept + model.slope * log1p(evidence)).alias(
            "score"
        ),
        F.filter(
            scored_segments, lambda passage: passage["e_value"] <= model.significance
        ).alias("passages"),
    )


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, end, sum) for every maximal-scoring segment of ``scores``, from left to right, in linear time.

    Each candidate points to the nearest preceding candidate that starts at a lower prefix sum. If a new candidate also
    ends at a higher prefix sum, it is merged with that predecessor and all candidates in between.
    """
    totals = np.append(0.0, np.cumsum(scores))
    pos_indices = np.flatnonzero(scores > 0)
    starts = []
    ends = []
    lows = []
    highs = []
    predecessors = []
    for end, low, high in zip(
        (pos_indices + 1).tolist(),
        totals[pos_indices].tolist(),
        totals[pos_indices + 1].tolist(),
    ):
        start, prev_idx = end - 1, len(starts) - 1
        while prev_idx >= 0 and (lows[prev_idx] >= low or highs[prev_idx] < high):
            predecessor_idx = predecessors[prev_idx]
            if lows[prev_idx] < low:
                start, low = starts[prev_idx], lows[prev_idx]
                for stack in (starts, ends, lows, highs, predecessors):
                    del stack[prev_idx:]
            prev_idx = predecessor_idx
        for stack, value in zip(
            (starts, ends, lows, highs, predecessors), (start, end, low, high, prev_idx)
        ):
            stack.append(value)
    return [
        (start, end, high - low)
        for start, end, low, high in zip(starts, ends, lows, highs)
    ]


def _neg_log_e_value(log_odds: Column, chance_per_word: float) -> Column:
    """Return the negative log of a segment's E-value."""
    return log_odds - log(chance_per_word * col("words"))


def _evidence_score(chance_per_word: float, significance: float) -> Column:
    """Sum ``-log(E)`` over the significant segments. If there are none, use the best segment's value, floored at 0."""
    scores = transform(
        "segments.log_odds",
        lambda log_odds: _neg_log_e_value(log_odds, chance_per_word),
    )
    significant = F.filter(scores, lambda score: score >= -math.log(significance))
    return greatest(
        aggregate(significant, lit(0.0), lambda acc, x: acc + x), array_max(scores)
    )


def _fit_lexicon(sample_df: DataFrame, prior: float, lexicon_terms: int) -> Lexicon:
    # Deduplicate word occurrences by context (previous and next word). Otherwise, all the rare words in a heavily
    # duplicated toxic text would be scored as toxic.
    contexts_udf = make_text_udf(
        _words_in_context, "array<struct<word: string, context: bigint>>"
    )
    contexts_df = sample_df.select("label", inline(contexts_udf("text"))).distinct()
    words_df = checkpoint(
        contexts_df.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
        )
    )
    count_aggs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    total_toxic, total_clean = words_df.agg(*count_aggs).first()
    if not total_toxic or not total_clean:
        return Lexicon({}, 0.0)

    toxic_rate = total_toxic / (total_toxic + total_clean)
    toxic, clean = col("toxic"), col("clean")
    log_odds = log((toxic / toxic_rate + prior) / (clean / (1 - toxic_rate) + prior))
    support = sum(
        when(
            count > 0, count * log(count / (expected_rate * (toxic + clean)))
        ).otherwise(0.0)
        for count, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )

    def select_toxic_terms(df: DataFrame) -> DataFrame:
        stats_df = (
            df.groupBy("term")
            .agg(*count_aggs)
            .select("term", log_odds.alias("log_odds"), support.alias("support"))
        )
        return stats_df.filter(
            (col("support") >= _MIN_SUPPORT) & (col("log_odds") >= math.log(_MIN_RATIO))
        )

    stems = (substring("word", 1, length) for length in _STEM_LENGTHS)
    terms_df = words_df.withColumn(
        "term", explode(array_distinct(array(concat("word", lit(_WORD_END)), *stems)))
    )
    # Attribute each word only to its best term, so a short stem is not selected on the counts of a longer one.
    matches_by_word = (
        LookupTable(select_toxic_terms(terms_df))
        .join(terms_df, ["term"])
        .groupBy("word", "toxic", "clean")
    )
    best_terms_df = matches_by_word.agg(
        max_by("term", struct("log_odds", F.length("term"))).alias("term")
    )
    lexicon_df = (
        select_toxic_terms(best_terms_df)
        .orderBy(desc("support"), "term")
        .limit(lexicon_terms)
    )
    term_rows = (
        best_terms_df.join(broadcast(lexicon_df), "term")
        .groupBy("term", "log_odds")
        .agg(*count_aggs)
        .collect()
    )
    other_toxic = total_toxic - sum(row.toxic for row in term_rows)
    other_clean = total_clean - sum(row.clean for row in term_rows)
    other_log_odds = math.log(
        (other_toxic / toxic_rate + prior) / (other_clean / (1 - toxic_rate) + prior)
    )
    return Lexicon(
        {row.term: row.log_odds for row in sorted(term_rows)}, other_log_odds
    )


def _scan_documents(
    docs: DataFrame, lexicon: Lexicon, *passthrough_cols: str
) -> DataFrame:
    scan_udf = make_text_udf(partial(_scan, lexicon=lexicon), _SCAN_SCHEMA)
    return docs.select(*passthrough_cols, scan_udf("text").alias("scan")).select(
        *passthrough_cols, "scan.*"
    )


def _normalise_vocabulary(words: Words) -> pa.Array:
    """Lowercase the vocabulary and remove punctuation and symbols, such as typographic quotes."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", ""
    )


def _words_in_context(texts: pa.Array) -> pa.Array:
    words = split_words(texts, _SEPARATORS)
    vocabulary = _normalise_vocabulary(words)
    hashes = hash_strings(vocabulary)[words.ids]
    prev_hashes = np.append(np.uint64(0), hashes)
    next_hashes = np.append(hashes, np.uint64(0))
    prev_hashes[words.bounds] = next_hashes[words.bounds] = 0
    contexts = (mix_hash64(prev_hashes[:-1]) ^ next_hashes[1:]).view(np.int64)
    pairs = pa.StructArray.from_arrays(
        [vocabulary.cast(pa.string()).take(words.ids), contexts], ["word", "context"]
    )
    return pa.ListArray.from_arrays(words.bounds, pairs)


def _scan(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    words = split_words(texts, _SEPARATORS)
    scores = lexicon.scores(_normalise_vocabulary(words))[words.ids]
    data, offsets = text_bytes(texts)
    continuation_offsets = np.flatnonzero(data >> 6 == 2)

    def to_char_offset(byte_offset: int) -> int:
        return int(byte_offset - np.searchsorted(continuation_offsets, byte_offset))

    segments = [
        [
            (
                to_char_offset(words.byte_starts[first + start])
                - to_char_offset(offset),
                to_char_offset(words.byte_ends[first + end - 1])
                - to_char_offset(offset),
                log_odds,
            )
            for start, end, log_odds in maximal_segments(scores[first:last])
        ]
        for offset, (first, last) in zip(offsets, pairwise(words.bounds))
    ]
    fields = [
        pa.array(np.diff(words.bounds)),
        pa.array(segments, pa.list_(_SEGMENT_TYPE)),
    ]
    return pa.StructArray.from_arrays(fields, ["words", "segments"])
