"""Sequence similarity of labels against the journal vocabulary, as Arrow-batched UDFs.

The score is the Ratcliff/Obershelp ratio ``2M / (len a + len b)`` of Python's ``difflib``:
M is found by taking the longest common block (earliest in ``a``, then in ``b``) and
recursing on the parts left and right of it. Order matters: ``ratio('tide', 'diet')`` is
0.25 and ``ratio('diet', 'tide')`` is 0.5. Spark has no such function, so this is the one
place where Python runs per value; it only ever sees distinct labels, and the vocabulary is
a small constant shipped inside the function.
"""

from __future__ import annotations

import difflib
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprep.schema import CANONICAL_NAMES, MATCH_THRESHOLD, vocabulary

# Executors may not have this package installed; ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ratio(a: str, b: str) -> float:
    """Ratcliff/Obershelp similarity of two strings (1.0 when both are empty)."""
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio() if (a or b) else 1.0


def _normalise(s: str) -> str:
    return s.lower().strip()


def scores_against(names: tuple[str, ...] = CANONICAL_NAMES) -> callable:
    """UDF ``label -> array<double>``: ratio of the lower-cased, stripped label against each
    name (also lower-cased and stripped), in the order given. NULL in, NULL out."""
    targets = tuple(_normalise(n) for n in names)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _scores(labels: pd.Series) -> pd.Series:
        out = []
        for label in labels:
            if label is None:
                out.append(None)
                continue
            a = _normalise(label)
            out.append([ratio(a, t) for t in targets])
        return pd.Series(out)

    return _scores


def best_candidate(threshold: float = MATCH_THRESHOLD) -> callable:
    """UDF ``cleaned_label -> struct<priority int, score double>``: the best-scoring vocabulary
    candidate at or above ``threshold`` (and above zero), earliest priority on ties.

    A candidate whose length alone caps its ratio below the threshold, or below the best
    score so far, is skipped without running the matcher.
    """
    candidates = [(p, _normalise(c)) for p, _, c in vocabulary()]
    schema = T.StructType([T.StructField("priority", T.IntegerType()), T.StructField("score", T.DoubleType())])

    @F.pandas_udf(schema)
    def _best(labels: pd.Series) -> pd.DataFrame:
        prio, score = [], []
        for label in labels:
            best_p, best_s = None, 0.0
            if label is not None:
                a = _normalise(label)
                for p, b in candidates:
                    total = len(a) + len(b)
                    bound = 2.0 * min(len(a), len(b)) / total if total else 1.0
                    if bound < threshold or bound <= best_s:
                        continue
                    s = ratio(a, b)
                    if s > best_s and s >= threshold:
                        best_p, best_s = p, s
            prio.append(best_p)
            score.append(best_s if best_p is not None else None)
        return pd.DataFrame({"priority": pd.array(prio, dtype="Int32"), "score": score})

    return _best


def pair_ratio() -> callable:
    """UDF ``(a, b) -> double``: the ratio of two strings as they are; NULL if either is."""

    @F.pandas_udf(T.DoubleType())
    def _ratio(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else ratio(x, y) for x, y in zip(a, b, strict=True)], dtype="Float64")

    return _ratio
