"""Ranked lexical search of a whole corpus for a stated set of items.

The search runs in reverse: the items' terms form an inverted index that every task holds,
and the documents stream through it. A task keeps the best documents of each item only, so
neither the corpus index nor any long result list ever exists. A first pass counts the
corpus statistics that the term weights need.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerprep.config import materialise
from ledgerprep.llm.text_batches import LOWER, byte_slices, encoded, map_texts, span_hashes, word_spans

# Item terms in one index. More items than that are searched in several passes.
INDEX_TERMS = 1_000_000

# Scores worked out at once inside a task, and tasks whose results are merged in a first step.
_SCORES_AT_ONCE = 2_000_000
_TASKS_MERGED = 1_000

# Terms are runs of digits, letters and all characters beyond ASCII.
TERM_BREAKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


class ItemIndex(NamedTuple):
    """Which items hold each term: term i has the postings from starts[i] to starts[i + 1]."""

    item_ids: pa.Array
    terms: np.ndarray  # term hashes in ascending order
    starts: np.ndarray
    items: np.ndarray  # for each posting, the item's place in item_ids
    weights: np.ndarray  # for each posting, how often the item holds the term, times the term's weight


class CorpusSize(NamedTuple):
    """Documents with at least one term, and all their terms with repeats."""

    documents: int
    terms: int


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of the texts in order, A-Z lower-cased, and each text's number of terms."""
    data, bounds = encoded(texts)
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, bounds, TERM_BREAKS)
    return span_hashes(data, starts, ends), np.diff(firsts)


def _item_terms(texts: pa.Array) -> dict[str, object]:
    hashes, sizes = term_hashes(texts)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return {"terms": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))}


def build_index(items: pa.Table) -> ItemIndex:
    """Index items (item_id, terms); weights are the terms' counts until the corpus is known."""
    terms = items.column("terms").combine_chunks()
    hashes = terms.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
    vocabulary, place = np.unique(hashes, return_inverse=True)
    postings, counts = np.unique(place * max(1, len(terms)) + owner, return_counts=True)
    return ItemIndex(
        items.column("item_id").combine_chunks(),
        vocabulary,
        np.searchsorted(postings, np.arange(len(vocabulary) + 1) * max(1, len(terms))),
        postings % max(1, len(terms)),
        counts.astype(np.int64),
    )


def count_known_terms(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms; then text, term and count for each of ``terms`` that a text holds."""
    hashes, sizes = term_hashes(texts)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[place] == hashes
    owner = np.repeat(np.arange(len(sizes)), sizes)[known]
    pairs, counts = np.unique(owner * len(terms) + place[known], return_counts=True)
    return sizes, pairs // len(terms), pairs % len(terms), counts


def measure_corpus(docs: DataFrame, terms: np.ndarray, text: str) -> tuple[CorpusSize, np.ndarray]:
    """The size of the corpus, and for each of ``terms`` the number of documents that hold it.

    Tasks count on their own and hand over one row for each term, so the totals that reach
    the driver are as many as the index has terms.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, total = np.zeros(len(terms), np.int64), 0, 0
        for piece in byte_slices(batches, "text"):
            sizes, _, found, _ = count_known_terms(piece.column("text"), terms)
            holders += np.bincount(found, minlength=len(terms))
            documents += np.count_nonzero(sizes)
            total += int(sizes.sum())
        seen = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *seen]), pa.array([documents, *holders[seen]]), pa.array([total, *np.zeros_like(seen)])],
            names=["term", "documents", "total"],
        )

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "term long, documents long, total long")
    sums = counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("total").alias("total")).toArrow()
    places, documents = sums.column("term").to_numpy(), sums.column("documents").to_numpy()
    holders = np.zeros(len(terms), np.int64)
    holders[places[places >= 0]] = documents[places >= 0]
    return CorpusSize(int(documents[places < 0].sum()), int(sums.column("total").to_numpy().sum())), holders


def term_weights(corpus: CorpusSize, holders: np.ndarray) -> np.ndarray:
    """A whole-number weight for each term, high for terms that few documents hold."""
    return np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)


def score_texts(texts: pa.Array, index: ItemIndex, corpus: CorpusSize) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, item and score wherever a text scores above zero, in portions of bounded size.

    A term counts for less the more often it has already occurred and the longer the text is
    against the average. All arithmetic is on whole numbers, so scores are the same everywhere.
    """
    sizes, owner, term, count = count_known_terms(texts, index.terms)
    norm = 75 + 25 * sizes * corpus.documents // max(1, corpus.terms)
    gain = 1_000_000_000 * count // (1000 * count + 12 * norm[owner])
    fan = index.starts[term + 1] - index.starts[term]
    n_items = len(index.item_ids)
    cost = np.cumsum(np.bincount(owner, fan, minlength=len(sizes)).astype(np.int64) + n_items)
    begin = 0
    while begin < len(sizes):
        before = cost[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(cost, before + _SCORES_AT_ONCE, side="right")))
        part = slice(*np.searchsorted(owner, [begin, end]))
        row = np.repeat(np.arange(part.start, part.stop), fan[part])
        posting = np.arange(len(row)) + np.repeat(index.starts[term[part]] - (np.cumsum(fan[part]) - fan[part]), fan[part])
        scores = np.zeros((end - begin) * n_items, np.int64)
        np.add.at(scores, (owner[row] - begin) * n_items + index.items[posting], index.weights[posting] * gain[row])
        hit = np.flatnonzero(scores)
        yield begin + hit // n_items, hit % n_items, scores[hit]
        begin = end


class BestDocuments:
    """The ``depth`` highest-scoring documents of each item; the smaller doc_id wins a tie."""

    def __init__(self, n_items: int, depth: int) -> None:
        self.depth = depth
        self.least = np.ones(n_items, np.int64)  # a lower score can no longer enter an item's list
        self.items = self.docs = self.scores = np.zeros(0, np.int64)

    def offer(self, items: np.ndarray, docs: np.ndarray, scores: np.ndarray) -> None:
        able = scores >= self.least[items]
        items = np.concatenate([self.items, items[able]])
        docs = np.concatenate([self.docs, docs[able]])
        scores = np.concatenate([self.scores, scores[able]])
        order = np.lexsort((docs, -scores, items))
        place = np.arange(len(order)) - np.searchsorted(items[order], items[order])
        best = order[place < self.depth]
        self.items, self.docs, self.scores = items[best], docs[best], scores[best]
        last = order[place == self.depth - 1]
        self.least[items[last]] = scores[last]


def _search_block(docs: DataFrame, items: pa.Table, schema: StructType, depth: int, text: str) -> DataFrame:
    """Each task's best documents for each item of one block: item_id, doc_id, score."""
    index = build_index(items)
    corpus, holders = measure_corpus(docs, index.terms, text)
    weights = np.repeat(term_weights(corpus, holders), np.diff(index.starts))
    index = index._replace(weights=index.weights * weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(len(index.item_ids), depth)
        for piece in byte_slices(batches, "text"):
            ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
            for row, item, score in score_texts(piece.column("text"), index, corpus):
                best.offer(item, ids[row], score)
        yield pa.RecordBatch.from_arrays(
            [index.item_ids.take(pa.array(best.items)), pa.array(best.docs), pa.array(best.scores)], names=schema.names
        )

    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    return named.mapInArrow(search, schema)


def rank_documents(docs: DataFrame, items: DataFrame, depth: int = 20, text: str = "text") -> DataFrame:
    """The ``depth`` best documents for each item: item_id, rank (from 1), doc_id, score.

    ``items`` holds item_id and text. Only documents that score above zero are listed; equal
    scores rank by ascending doc_id. Null and empty texts hold no terms. Rows that repeat an
    item_id are one item with the terms of all its different texts. Rows without an item_id
    or doc_id cannot be named and are not listed, but such documents count in the term
    weights. Rows that repeat a doc_id each take a place.
    """
    texts = items.where("item_id is not null").select("item_id", F.col("text").alias("item_text")).distinct()
    found = map_texts(texts, "item_text", ["item_id"], "terms array<long>", _item_terms).where("size(terms) > 0")
    termed = materialise(found.groupBy("item_id").agg(F.flatten(F.collect_list("terms")).alias("terms")))
    total = termed.agg(F.sum(F.size("terms").cast("long"))).first()[0] or 0
    blocks = -(-total // INDEX_TERMS)
    schema = StructType([items.schema["item_id"], StructField("doc_id", LongType()), StructField("score", LongType())])
    results = []
    for block in range(blocks):
        members = termed.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if members.num_rows:
            results.append(_search_block(docs, members, schema, depth, text))
    if not results:
        return items.sparkSession.createDataFrame([], schema).select("item_id", F.lit(0).alias("rank"), "doc_id", "score")
    listed = reduce(DataFrame.unionByName, results).withColumn("merged", F.floor(F.spark_partition_id() / _TASKS_MERGED))
    best = [F.col("score").desc(), F.col("doc_id")]
    first = F.row_number().over(Window.partitionBy("item_id", "merged").orderBy(*best))
    merged = listed.withColumn("rank", first).where(F.col("rank") <= depth)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best)))
    return ranked.where(F.col("rank") <= depth).select("item_id", "rank", "doc_id", "score")
