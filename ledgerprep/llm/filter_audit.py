"""How document filters interact: what each one removes, in every order of applying them.

All documents are first counted by the set of filters they fail. For each part of the corpus
these counts form a decision diagram with one level for each filter. Swapping neighbouring
levels turns the diagram for one order into that for the next, and the path of passed
filters from its root tells how many documents are left after each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.config import materialise
from ledgerprep.llm.text_batches import encoded, map_texts, mixed, per_text_sum, span_hashes, word_spans

# One letter for each filter, and when a text fails it. A copy of an earlier text fails COPY.
TEXT_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_chars",
    "D": "has_marks",
}
COPY = "E"

STATISTICS = "n_words long, n_distinct_words long, n_capitals long, n_chars long, has_marks boolean, digest binary"

_MARK = np.isin(np.arange(256), [ord(c) for c in "#$%&*|"])
_TALLIES = ["documents", "good", "toxic"]


def text_statistics(texts: pa.Array) -> dict[str, object]:
    """What the filters test of each whole text, and a 128-bit digest that equal texts share."""
    data, bounds = encoded(texts)
    starts, ends, firsts = word_spans(data, bounds)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    words = mixed(span_hashes(data, starts, ends) + mixed(owner.astype(np.uint64) + np.uint64(1)))
    _, once = np.unique(words, return_index=True)
    content = data.tobytes()
    digests = [xxhash.xxh3_128_digest(content[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return {
        "n_words": np.diff(firsts),
        "n_distinct_words": np.bincount(owner[once], minlength=len(texts)),
        "n_capitals": per_text_sum((data >= ord("A")) & (data <= ord("Z")), bounds),
        "n_chars": per_text_sum((data & 0xC0) != 0x80, bounds),
        "has_marks": per_text_sum(_MARK[data], bounds) > 0,
        "digest": pa.array(digests, pa.binary()),
    }


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "source", text: str = "text") -> DataFrame:
    """Documents by part and set of failed filters: part, failed, documents, good, toxic.

    Bit i of ``failed`` stands for the i-th filter. ``good`` and ``toxic`` count documents with
    these labels (``labels``: doc_id, quality, toxic). A null part is the empty one, a null text
    is empty. Of equal texts the smallest doc_id passes the copy filter; rows without a doc_id
    come last, and of rows that repeat a doc_id one passes. A doc_id labelled more than once is
    good or toxic if any of its labels says so.
    """
    flag = lambda label: F.max(F.coalesce(F.col(label) == 1, F.lit(False)).cast("long")).alias(label)
    judged = labels.where("doc_id is not null").groupBy("doc_id").agg(flag("quality"), flag("toxic"))
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    fails = [F.expr(condition).cast("int") * (1 << i) for i, condition in enumerate(TEXT_FILTERS.values())]
    measured = map_texts(rows, "text", ["doc_id", "part"], STATISTICS, text_statistics)
    measured = measured.select("doc_id", "part", "digest", sum(fails, F.lit(0)).alias("failed"))
    known = materialise(
        measured.join(judged, "doc_id", "left").select(
            "doc_id",
            "part",
            "digest",
            "failed",
            F.lit(1).cast("long").alias("documents"),
            F.coalesce("quality", F.lit(0)).alias("good"),
            F.coalesce("toxic", F.lit(0)).alias("toxic"),
        )
    )
    # Every text's first document passes the copy filter; all documents less these fail it.
    # So a text with very many copies is only ever counted, never gathered.
    order = [F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "failed", "documents", "good", "toxic"]
    firsts = known.groupBy("digest").agg(F.min(F.struct(*order)).alias("first")).select("first.*")
    count = lambda some: some.groupBy("part", "failed").agg(*[F.sum(t).alias(t) for t in _TALLIES])
    copy = 1 << len(TEXT_FILTERS)
    passing = count(firsts)
    failing = count(known).select("part", (F.col("failed") + copy).alias("failed"), *_TALLIES)
    less = passing.select("part", (F.col("failed") + copy).alias("failed"), *[(-F.col(t)).alias(t) for t in _TALLIES])
    return count(passing.unionByName(failing).unionByName(less)).where("documents > 0")


class Node(NamedTuple):
    """Documents that share their results so far: how many (all, good, toxic), and those that
    pass and fail the filter of this level. Equal nodes are one object."""

    tally: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


class DecisionDiagram:
    """Counts of failure sets, with one level for each filter in the current order."""

    def __init__(self, counts: dict[int, tuple[int, ...]], n_filters: int) -> None:
        self.order = list(range(n_filters))
        self._nodes: dict[Node, Node] = {}
        self.root = self._build(counts, 0)

    def _node(self, passed: Node | None, failed: Node | None) -> Node | None:
        if passed is None and failed is None:
            return None
        tallies = [n.tally for n in (passed, failed) if n is not None]
        node = Node(tuple(map(sum, zip(*tallies, strict=True))), passed, failed)
        return self._nodes.setdefault(node, node)

    def _build(self, counts: dict[int, tuple[int, ...]], level: int) -> Node | None:
        if not counts:
            return None
        if level == len(self.order):
            leaf = Node(next(iter(counts.values())))
            return self._nodes.setdefault(leaf, leaf)
        halves = [{f: n for f, n in counts.items() if (f >> level & 1) == bit} for bit in (0, 1)]
        return self._node(self._build(halves[0], level + 1), self._build(halves[1], level + 1))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below; other levels keep their nodes' shape."""
        done: dict[int, Node | None] = {}

        def changed(node: Node | None, above: int) -> Node | None:
            if node is None:
                return None
            if id(node) not in done:
                passed, failed = node.passed, node.failed
                if above:
                    made = self._node(changed(passed, above - 1), changed(failed, above - 1))
                else:
                    pp, pf = (passed.passed, passed.failed) if passed else (None, None)
                    fp, ff = (failed.passed, failed.failed) if failed else (None, None)
                    made = self._node(self._node(pp, fp), self._node(pf, ff))
                done[id(node)] = made
            return done[id(node)]

        self.root = changed(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def remaining(self) -> list[tuple[int, ...]]:
        """Tallies before the first filter and after each: the path on which all are passed."""
        node, path = self.root, []
        for _ in range(len(self.order) + 1):
            path.append(node.tally if node else (0, 0, 0))
            node = node.passed if node else None
        return path


def adjacent_swaps(n: int) -> Iterator[int]:
    """Levels to swap with their next one, so that ``n`` levels go through all their orders.

    The last level moves through the others and back; each time it rests at an end, the
    others take their own next swap.
    """
    if n < 2:
        return
    others, leftwards = adjacent_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if leftwards else range(n - 1)
        step = next(others, None)
        if step is None:
            return
        yield step + leftwards
        leftwards = not leftwards


STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def filter_steps(counts: dict[int, tuple[int, ...]], filters: str) -> list[dict[str, object]]:
    """Every step of every order of ``filters``, for the documents counted by failure set."""
    diagram = DecisionDiagram(counts, len(filters))
    paths = {tuple(diagram.order): diagram.remaining()}
    for level in adjacent_swaps(len(filters)):
        diagram.swap(level)
        paths[tuple(diagram.order)] = diagram.remaining()
    removed = {order: [a[0] - b[0] for a, b in zip(path, path[1:], strict=False)] for order, path in paths.items()}
    over_all, alone, last = [0] * len(filters), [0] * len(filters), [0] * len(filters)
    for order, gone in removed.items():
        alone[order[0]], last[order[-1]] = gone[0], gone[-1]
        for f, n in zip(order, gone, strict=True):
            over_all[f] += n
    return [
        {
            "filter_order": "".join(filters[f] for f in order),
            "step": i + 1,
            "kept": path[i + 1][0],
            "removed": removed[order][i],
            "redundant": alone[f] - removed[order][i],
            "unique_fails": last[f],
            "good_lost": path[i][1] - path[i + 1][1],
            "toxic_lost": path[i][2] - path[i + 1][2],
            "shapley": over_all[f],
        }
        for order, path in paths.items()
        for i, f in enumerate(order)
    ]


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source", text: str = "text") -> DataFrame:
    """One row for each part, order of the filters and step (see STEPS).

    ``kept`` documents are left after the step and ``removed`` go in it; ``redundant`` ones fail
    its filter but had gone before, ``unique_fails`` fail no other. ``good_lost`` and
    ``toxic_lost`` are labelled documents among the removed. ``shapley`` sums what the filter
    removes over all orders. A table without documents has no parts and gives no rows. See
    count_failures for nulls and repeated rows.
    """
    filters = "".join(TEXT_FILTERS) + COPY

    def steps(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        counts = {r["failed"]: tuple(r[t] for t in _TALLIES) for r in table.to_pylist()}
        made = pa.Table.from_pylist(filter_steps(counts, filters))
        made = made.set_column(1, "step", made.column("step").cast(pa.int32()))
        return made.add_column(0, "part", pa.array([key[0].as_py()] * made.num_rows, pa.string()))

    return count_failures(docs, labels, part, text).groupBy("part").applyInArrow(steps, STEPS)
