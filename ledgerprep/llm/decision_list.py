"""Quality rules as a learned decision list over text statistics.

Sequential covering learns short conjunctions of thresholds that pick out poor texts: a rule
is grown on one part of the labelled statistics, pruned on the other, and the rows it covers
are set aside before the next. The list becomes one ordered Spark expression that people can
read and change.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.llm.text_batches import (
    encoded,
    map_texts,
    mixed,
    per_text_sum,
    span_hashes,
    window_hashes,
    word_spans,
)

SAMPLE_PER_CLASS = 10_000
REPEATED_WINDOW = 3

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, n_marks long"

# Ratios that rules may test, with a denominator of at least one.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_MARK = np.isin(np.arange(256), [ord(c) for c in "!?"])


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an equal one stands earlier, and whether any other is equal."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]]) if len(keys) else np.zeros(0, bool)
    earlier, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order] = same
    shared[order] = same | np.concatenate([same[1:], [False]]) if len(keys) else same
    return earlier, shared


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each whole text; null counts as empty."""
    data, bounds = encoded(texts)
    starts, ends, firsts = word_spans(data, bounds)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts)).astype(np.uint64)
    count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)])
    # Lines end at a line break or at the end of their text.
    edges = np.unique(np.concatenate([np.flatnonzero(data == 0x0A) + 1, bounds]))
    line_start, line_end = edges[:-1], edges[1:]
    line_end = line_end - (data[np.maximum(line_end, 1) - 1] == 0x0A) if len(data) else line_end
    wordy = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[wordy], line_end[wordy]
    line_owner = np.searchsorted(bounds, line_start, side="right") - 1
    repeated_line, _ = _seen_before(mixed(span_hashes(data, line_start, line_end) + mixed(line_owner.astype(np.uint64) + np.uint64(1))))

    covered = np.zeros(len(starts) + 1, np.int64)
    windows = window_hashes(span_hashes(data, starts, ends), REPEATED_WINDOW)
    whole = np.flatnonzero(owner[: len(windows)] == owner[REPEATED_WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    _, shared = _seen_before(mixed(windows[whole] + mixed(owner[whole] + np.uint64(1))))
    at = whole[shared]
    np.add.at(covered, at, 1)
    np.add.at(covered, at + REPEATED_WINDOW, -1)
    return {
        "n_words": np.diff(firsts),
        "word_chars": per_text_sum(letters[ends] - letters[starts], firsts),
        "n_symbols": count(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_owner[repeated_line], minlength=len(texts)),
        "n_repeat_words": per_text_sum((np.cumsum(covered[:-1]) > 0).astype(np.int64), firsts),
        "n_lines": np.bincount(line_owner, minlength=len(texts)),
        "n_capitals": count(_CAPITAL[data]),
        "n_marks": count(_MARK[data]),
    }


def with_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns and the counts of every whole text."""
    return map_texts(docs, text, keep, STATISTICS, text_statistics)


Rule = list[tuple[str, str, float]]


def _covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    covered = np.ones(len(next(iter(table.values()))), bool)
    for feature, sign, threshold in rule:
        covered &= table[feature] >= threshold if sign == ">=" else table[feature] <= threshold
    return covered


def _grow(table: dict[str, np.ndarray], poor: np.ndarray, longest: int) -> Rule:
    """Add the threshold with the highest information gain until only poor texts are covered."""
    rule: Rule = []
    covered = np.ones(len(poor), bool)
    while len(rule) < longest and covered.any() and not poor[covered].all():
        before = np.log2(max(poor[covered].mean(), 1e-9))
        best = (0.0, None)
        for feature, values in table.items():
            for threshold in np.unique(np.quantile(values[covered], np.linspace(0.01, 0.99, 50))):
                for sign, picked in ((">=", covered & (values >= threshold)), ("<=", covered & (values <= threshold))):
                    hits = (poor & picked).sum()
                    if hits and picked.sum() < covered.sum():
                        gain = hits * (np.log2(hits / picked.sum()) - before)
                        if gain > best[0] + 1e-9:
                            best = (gain, (feature, sign, float(threshold)))
        if best[1] is None:
            break
        rule.append(best[1])
        covered = _covers(rule, table)
    return rule


def learn_rules(
    table: dict[str, np.ndarray], poor: np.ndarray, least_precision: float = 0.9, longest: int = 3, most_rules: int = 12
) -> list[Rule]:
    """An ordered list of rules for poor texts, each a conjunction of thresholds.

    Every third row is held back for pruning: conditions are dropped from a rule's end as
    long as that does not lower its precision there. Learning stops at the first rule that is
    not precise enough, or when no poor text is left.
    """
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    held_back = np.arange(len(poor)) % 3 == 0
    while len(rules) < most_rules and (poor & left & ~held_back).any():
        grow = {k: v[left & ~held_back] for k, v in table.items()}
        prune = {k: v[left & held_back] for k, v in table.items()}
        poor_prune = poor[left & held_back]
        rule = _grow(grow, poor[left & ~held_back], longest)

        def precision(some: Rule, prune=prune, poor_prune=poor_prune) -> float:
            covered = _covers(some, prune)
            return (poor_prune[covered].sum() + 0.5) / (covered.sum() + 1) if len(covered) else 0.0

        while len(rule) > 1 and precision(rule[:-1]) >= precision(rule):
            rule = rule[:-1]
        covered = _covers(rule, table) & left if rule else np.zeros(len(poor), bool)
        if not covered.any() or (poor & covered).sum() < least_precision * covered.sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def as_condition(rules: list[Rule]) -> Column:
    """The list as one Spark expression: false at the first rule that holds, true if none does."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        holds = F.lit(True)
        for feature, sign, threshold in rule:
            value = F.expr(FEATURES[feature])
            holds = holds & (value >= threshold if sign == ">=" else value <= threshold)
        verdict = F.when(holds, False).otherwise(verdict)
    return verdict


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def judge_quality(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Every document's counts, ``base_failed`` and ``kept``.

    Rules are learned from the labelled documents that pass the base check (``labels``:
    doc_id, quality 0 or 1), at most SAMPLE_PER_CLASS of each class; only their counts are
    collected. Without labels the base check decides alone. Null and empty texts have no
    words and fail it.
    """
    from ledgerprep.config import materialise
    from ledgerprep.llm.labelled import labelled_sample

    counted = materialise(with_statistics(docs, ["doc_id"], text)).withColumn("base_failed", base_failed())
    rows = labelled_sample(counted.where("not base_failed"), labels, "quality", SAMPLE_PER_CLASS)
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").select("label", *[F.expr(e).alias(n) for n, e in FEATURES.items()]).toArrow()
    rules = learn_rules({n: rows.column(n).to_numpy() for n in FEATURES}, rows.column("label").to_numpy() == 0)
    return counted.withColumn("kept", ~F.col("base_failed") & as_condition(rules))
