"""Quality scoring with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are trained on text statistics from a labelled sample. Every path from a root becomes a rule such
as ``symbol_share > 0.08 and words > 20``, and lasso logistic regression selects a few informative rules. Statistics and
rules are both Spark column expressions, so scoring a corpus takes one scan with no shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    greatest,
    length,
    lit,
    log1p,
    regexp_replace,
    size,
    struct,
    when,
)

from roadrisk.functions.columns import pushdown_barrier
from roadrisk.llm.learning import (
    SAMPLE_SIZE,
    base_log_odds,
    fit_lasso_logistic,
    sample_labelled_texts,
    log_odds_to_probability,
    sigmoid,
)
from roadrisk.session import repartition_small_input

_LEARNING_RATE = 0.3
_ROWS_PER_TREE = 4096
_MIN_LEAF_ROWS = 2


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a mapping of names to NumPy arrays, or on a Spark struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are ``intercept`` plus the weights of all rules that a text matches."""

    intercept: float
    weights: dict[Rule, float]

    def compile(self, statistics: Column) -> Column:
        """Build the score expression over the struct column produced by :func:`with_statistics`."""
        terms = [
            when(_matches_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return log_odds_to_probability(_balanced_sum([lit(self.intercept), *terms]))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    trees: int = 48,
    depth: int = 3,
    penalty: float = 1.0,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit rules on the ``text`` of up to ``sample_size`` documents that have a ``quality`` in ``labels``.

    Rules have up to ``depth`` conditions, and a higher ``penalty`` selects fewer rules. Only the sample's statistics
    are collected to the driver. Null and duplicate labels are handled as in :func:`sample_labelled_texts`. With a
    single class there are no rules and every text gets the smoothed base rate, which is 0.5 if there are no labels.
    """
    sample = with_statistics(
        sample_labelled_texts(docs, labels, "quality", sample_size), "doc_id", "label"
    )
    table = sample.select("doc_id", "label", "statistics.*").toArrow().sort_by("doc_id")
    targets = table["label"].to_numpy()
    statistics = {name: table[name].to_numpy() for name in table.column_names[2:]}

    # Deduplicate rules that match identical or complementary sets of rows, keeping the shortest.
    rules_by_mask = {}
    for rule in sorted(
        _boosted_paths(statistics, targets, trees, depth, np.random.default_rng(seed)),
        key=len,
    ):
        mask = _matches_rule(rule, statistics)
        rules_by_mask.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(rules_by_mask.values())
    features = (
        np.array([_matches_rule(rule, statistics) for rule in rules])
        .reshape(len(rules), len(targets))
        .T
    )
    intercept, weights = fit_lasso_logistic(features, targets, penalty)
    return RuleEnsemble(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full ``text``.

    Null text is scored as empty. Null and duplicate ids are passed through, and other columns are ignored.
    """
    doc_stats = with_statistics(
        repartition_small_input(docs.select("doc_id", "text")), "doc_id"
    )
    return doc_stats.select("doc_id", model.compile(col("statistics")).alias("score"))


def with_statistics(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and a ``statistics`` struct for ``text``. All statistics are 0 for null or empty text."""
    text = coalesce("text", lit(""))
    tokenised = docs.select(
        *keep_cols,
        length(text).alias("_characters"),
        array_remove(F.split(text, r"\s+"), "").alias("_words"),
        array_remove(F.split(text, "\n"), "").alias("_lines"),
        # Stripping lowercase letters and whitespace removes most prose, so rarer character classes are cheap to count.
        regexp_replace(text, r"[\p{Ll}\s\p{Lo}\p{M}]+", "").alias("_marks"),
    )
    n_words = size("_words")
    n_lines = size("_lines")
    n_non_space = length(array_join("_words", ""))

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def char_ratio(char_class: str) -> Column:
        return safe_ratio(
            length("_marks") - length(regexp_replace("_marks", f"[{char_class}]+", "")),
            n_non_space,
        )

    statistics = {
        "words": n_words,
        "word_length": safe_ratio(n_non_space, n_words),
        "words_per_line": safe_ratio(n_words, n_lines),
        "repeated_word_share": safe_ratio(
            n_words - size(array_distinct("_words")), n_words
        ),
        "vocabulary_growth": safe_ratio(
            log1p(size(array_distinct("_words"))), log1p(n_words)
        ),
        "repeated_line_share": safe_ratio(
            n_lines - size(array_distinct("_lines")), n_lines
        ),
        "space_share": safe_ratio(col("_characters") - n_non_space, col("_characters")),
        "small_letter_share": safe_ratio(n_non_space - length("_marks"), n_non_space),
        "capital_share": char_ratio(r"\p{Lu}"),
        "digit_share": char_ratio(r"\p{N}"),
        "punctuation_share": char_ratio(".,;:!?"),
        "symbol_share": char_ratio(r"^\p{L}\p{N}.,;:!?"),
    }
    fields = (value.cast("double").alias(name) for name, value in statistics.items())
    doc_stats = tokenised.select(*keep_cols, struct(*fields).alias("statistics"))
    return doc_stats.select(
        *keep_cols, pushdown_barrier(col("statistics")).alias("statistics")
    )


def _matches_rule(rule: Rule, statistics):
    return reduce(
        lambda acc, mask: acc & mask,
        (condition.holds(statistics) for condition in rule),
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum ``terms`` pairwise so that the expression tree has logarithmic depth."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _boosted_paths(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield the path to every node of gradient-boosted trees of varying depth, with row and feature subsampling."""
    if len(np.unique(labels)) < 2:
        return
    log_odds = np.full(len(labels), base_log_odds(labels))
    for tree in range(trees):
        probs = sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_names = rng.permutation(list(statistics))[
            : 2 * len(statistics) // 3
        ].tolist()
        nodes = [
            (
                (),
                rng.permutation(len(labels))[
                    : min(_ROWS_PER_TREE, 3 * len(labels) // 4 + 1)
                ],
            )
        ]
        while nodes:
            path, rows = nodes.pop()
            node_stats = {name: statistics[name][rows] for name in feature_names}
            split = (
                _best_split(node_stats, residuals[rows], hessians[rows])
                if len(path) <= tree % depth
                else ()
            )
            for condition in split:
                nodes.append(((*path, condition), rows[condition.holds(node_stats)]))
                yield tuple(sorted((*path, condition)))
            if path and not split:
                log_odds[_matches_rule(path, statistics)] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )


def _best_split(
    statistics: dict[str, np.ndarray], residuals: np.ndarray, hessians: np.ndarray
) -> tuple[Condition, ...]:
    """Return the two conditions of the highest-gain split, or an empty tuple if no split reduces the loss."""
    best_gain = residuals.sum() ** 2 / (hessians.sum() + 1)
    best = ()
    for name, values in statistics.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        residual_sums = residuals[order].cumsum()
        hessian_sums = hessians[order].cumsum()
        splits = np.flatnonzero(sorted_values[:-1] < sorted_values[1:])
        splits = splits[
            (splits + 1 >= _MIN_LEAF_ROWS)
            & (splits < len(sorted_values) - _MIN_LEAF_ROWS)
        ]
        gains = residual_sums[splits] ** 2 / (hessian_sums[splits] + 1)
        gains += (residual_sums[-1] - residual_sums[splits]) ** 2 / (
            hessian_sums[-1] - hessian_sums[splits] + 1
        )
        if gains.max(initial=0) > best_gain:
            split_idx = splits[gains.argmax()]
            threshold = (
                float(sorted_values[split_idx] + sorted_values[split_idx + 1]) / 2
            )
            best_gain = gains.max()
            best = (Condition(name, False, threshold), Condition(name, True, threshold))
    return best
