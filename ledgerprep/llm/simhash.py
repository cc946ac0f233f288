"""Near-duplicate groups from SimHash fingerprints.

A fingerprint summarises a text's word shingles in 64 bits; near copies differ in few bits.
Fingerprints within a small bit distance are found by their segment popcounts: each pair of
bits is replaced by its number of ones. The Manhattan distance between two such vectors
never exceeds the bit distance, so a grid over the vectors yields every close pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.config import materialise
from ledgerprep.llm.components import connected_components
from ledgerprep.llm.text_batches import IS_SPACE, LOWER, encoded, map_texts, word_spans

SHINGLE_WORDS = 3
MAX_BITS = 2

# Segments are dealt into this many groups; two fingerprints within ``max_bits`` agree on the
# popcounts of all groups but ``max_bits``.
SEGMENT_GROUPS = 6

# Grid cells with more fingerprints are linked through shared neighbours instead of by pairs.
PAIRED_CELL = 100

_SEED = 42
_LOW_BITS = 0x5555555555555555


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text as a signed 64-bit number.

    Words are lower-cased (A-Z) and joined by one space; a text with fewer words than a
    shingle is one shingle, and one without words has fingerprint 0. A bit is 1 when more
    than half of the shingle hashes (XXH64, seed 42) have it.
    """
    data, bounds = encoded(texts)
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, bounds)
    if not len(starts):
        return np.zeros(len(texts), np.int64)
    # Write each word with one space after it, so that a shingle is one run of bytes.
    sizes = ends - starts + 1
    places = np.cumsum(sizes) - sizes
    joined = np.full(places[-1] + sizes[-1], 0x20, np.uint8)
    target = np.repeat(places - starts, sizes - 1)
    source = np.flatnonzero(~IS_SPACE[data])
    joined[source + target] = data[source]
    content = joined.tobytes()

    counts = np.diff(firsts)
    shingles = np.where(counts == 0, 0, np.maximum(1, counts - shingle_words + 1))
    begin_word = np.arange(shingles.sum()) + np.repeat(firsts[:-1] - (np.cumsum(shingles) - shingles), shingles)
    end_word = np.minimum(begin_word + shingle_words, np.repeat(firsts[1:], shingles)) - 1
    begins, stops = places[begin_word], places[end_word] + sizes[end_word] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(content[a:b], _SEED) for a, b in zip(begins.tolist(), stops.tolist(), strict=True)), np.uint64, len(begins)
    )
    result = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(shingles)
    heads = (np.cumsum(shingles) - shingles)[filled]
    for bit in range(64):
        ones = np.add.reduceat(((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int32), heads)
        result[filled] |= (2 * ones > shingles[filled]).astype(np.uint64) << np.uint64(bit)
    return result.view(np.int64)


def with_fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``keep`` columns and the fingerprint of every whole text."""
    return map_texts(docs, text, keep, "fingerprint long", lambda texts: {"fingerprint": fingerprints(texts, shingle_words)})


def segment_popcounts(bits: Column) -> Column:
    """The number of ones in each two-bit segment, packed into the segments' own places."""
    low = bits.bitwiseAND(F.lit(_LOW_BITS))
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(_LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def manhattan_distance(a: Column, b: Column) -> Column:
    """The Manhattan distance between two packed popcount vectors (fields hold 0, 1 or 2)."""
    differing = a.bitwiseXOR(b)
    low = differing.bitwiseAND(F.lit(_LOW_BITS))
    high = F.shiftrightunsigned(differing, 1).bitwiseAND(F.lit(_LOW_BITS))
    return F.bit_count(low.bitwiseOR(high)) + F.bit_count(high.bitwiseAND(F.bitwise_not(low)))


def _cell_masks(max_bits: int) -> list[int]:
    groups = max(SEGMENT_GROUPS, max_bits + 1)
    parts = [sum(0b11 << (2 * s) for s in range(32) if s * groups // 32 == g) for g in range(groups)]
    masks = [sum(chosen) for chosen in combinations(parts, groups - max_bits)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` (at most 2) of each other.

    ``prints`` holds distinct values in column fingerprint. Pairs that share a grid cell are
    screened by Manhattan distance and verified by bit distance. In a cell with very many
    members pairs would grow with the square of its size; its members are linked to the
    values one bit away instead: two fingerprints are within two bits exactly if they share
    such a value or one is such a value of the other. No link between groups is lost either way.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    counts = segment_popcounts(F.col("fingerprint"))
    cells = prints.select(
        "fingerprint",
        F.posexplode(F.array(*[counts.bitwiseAND(F.lit(m)) for m in _cell_masks(max_bits)])).alias("mask", "cell"),
    )
    crowded = materialise(cells.groupBy("mask", "cell").count().where(F.col("count") > PAIRED_CELL).drop("count"))
    sparse = cells.join(crowded, ["mask", "cell"], "left_anti")
    a, b = F.col("x.fingerprint"), F.col("y.fingerprint")
    pairs = (
        sparse.alias("x")
        .join(sparse.alias("y"), (F.col("x.mask") == F.col("y.mask")) & (F.col("x.cell") == F.col("y.cell")) & (a < b))
        .where(manhattan_distance(segment_popcounts(a), segment_popcounts(b)) <= max_bits)
        .where(F.bit_count(a.bitwiseXOR(b)) <= max_bits)
        .select(a.alias("a"), b.alias("b"))
    )
    flips = F.array(*[F.lit(m - (1 << 64) if m >= 1 << 63 else m) for m in [0, *(1 << i for i in range(64))]])
    dense = cells.join(crowded, ["mask", "cell"], "left_semi").select("fingerprint").distinct()
    nearby = dense.select("fingerprint", F.explode(F.transform(flips, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("near"))
    if max_bits == 1:
        links = nearby.join(dense.withColumnRenamed("fingerprint", "near"), "near", "left_semi").select(
            F.col("fingerprint").alias("a"), F.col("near").alias("b")
        )
    else:
        hubs = nearby.groupBy("near").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
        links = nearby.join(hubs, "near").select(F.col("fingerprint").alias("a"), "b")
    return pairs.unionByName(links.where("a <> b"))


def near_duplicate_groups(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint and group: doc_id, fingerprint (hex), component_id.

    Documents are grouped when a chain of fingerprints, each within ``max_bits`` of the next,
    joins them; a group is named by its smallest doc_id. Texts without words share
    fingerprint 0 and are grouped like any other. Rows without a doc_id keep their place in
    the result; a group with no id at all has a null component_id.
    """
    prints = materialise(with_fingerprints(docs, ["doc_id"], text, shingle_words))
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, text: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near duplicates: the smallest doc_id of each group stays.

    A doc_id names one document, so rows that repeat it stay or go together. Rows without a
    doc_id cannot be told apart and stay.
    """
    groups = near_duplicate_groups(docs, text, max_bits=max_bits)
    surplus = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)
