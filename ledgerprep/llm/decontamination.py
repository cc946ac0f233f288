"""Find benchmark questions in documents, also when their numbers or names were changed.

Copies are found by windows of five lower-cased words, joined by hash against the benchmark's.
For changed questions, texts become templates: numbers, units after a number, and names turn
into typed placeholders. Windows of five template words are joined likewise, and each
value behind a placeholder must then have become one value in the document. Different numbers
may become the same one, different names may not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.llm.text_batches import LOWER, byte_slices, encoded, mixed, span_hashes, window_hashes

WINDOW_WORDS = 5
SIMILARITY = 0.8

# A template window needs this many plain words: placeholders alone would match any table of numbers.
PLAIN_WORDS = 3

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "g mg kg lb lbs oz ton tons gram grams kilogram kilograms pound pounds ounce ounces "
    "ml l liter liters litre litres gallon gallons cup cups "
    "s sec ms min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years "
    "percent degrees celsius fahrenheit mph kmh kph w kw v hz gb mb kb "
    "dollar dollars cent cents euro euros usd eur gbp"
).split()

# Words that are no names where they are capitalised. Any other word may be one, also at the
# start of a sentence; there it does no harm, as both texts then have the same placeholder.
PLAIN_WHEN_CAPITAL = (
    "a an the this that these those some any all each every both no not one two three four five six seven eight nine ten "
    "i he she it we you they his her its our your their my me him them us "
    "who what which when where why how whose whom if then than as so because since while after before until once "
    "and or but nor yet for of in on at by to from with without into over under between during about against "
    "is are was were be been am do does did has have had should would could must "
    "there here now today also only first next last another other "
    "find compute calculate determine evaluate solve simplify suppose assume consider let given write show prove explain "
    "describe choose select complete answer name list give round express estimate use"
).split()

# Slots of the bitmap that screens document windows before the join: 8 MB at any benchmark size.
_SCREEN_SLOTS = 1 << 26

_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[c for c in range(256) if c >= 0x80 or chr(c).isalnum()]] = True
_ENDS_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?:;\n\"|"])
_PARTS_NAMES = ~_IN_WORD & ~np.isin(np.arange(256), [ord(c) for c in " -'"])
# Keeps the hashes of copied windows apart from those of templates without placeholders.
_COPY = np.uint64(0xC0FFEE5EED123457)
_NUMBER, _UNIT, _NAME = np.array([11, 22, 33], np.uint64)


def _hash_words(words: list[str]) -> np.ndarray:
    data, bounds = encoded(pa.array(words))
    return span_hashes(data, bounds[:-1], bounds[1:])


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each run of letters and digits, and each text's first run (one more at the end)."""
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    first[cuts], last[cuts - 1] = inside[cuts + 1], inside[cuts]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def copy_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of lower-cased words: text index, first word's position and hash."""
    data, bounds = encoded(pc.utf8_lower(texts))
    starts, ends, firsts = _words(data, bounds)
    hashes = window_hashes(span_hashes(data, starts, ends), WINDOW_WORDS) ^ _COPY
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    at = np.flatnonzero(owner[: len(hashes)] == owner[WINDOW_WORDS - 1 :])
    return owner[at], at - firsts[owner[at]], hashes[at]


def template_windows(texts: pa.Array, least_plain: int = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Template windows of texts: text index, first word's position, hash, and placeholder values.

    Words are runs of letters and digits. A number starts with a digit and may hold points and
    commas between digits. A name is a run of capitalised words that are not in
    PLAIN_WHEN_CAPITAL. Each takes one place, so that longer values shift nothing. Windows need ``least_plain`` words that are no placeholders;
    a name that opens a sentence counts as one, since it may be any word. Values are hashes of
    the lower-cased words behind the placeholders, odd for names and even for others.
    """
    data, bounds = encoded(texts)
    starts, ends, firsts = _words(data, bounds)
    n = len(starts)
    if n < WINDOW_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), pa.array([], pa.list_(pa.int64()))
    values = span_hashes(LOWER[data], starts, ends)
    opening = data[starts]
    number = (opening >= ord("0")) & (opening <= ord("9"))
    unit = np.isin(values, _hash_words(UNITS)) & np.concatenate([[False], number[:-1]])
    breaks = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[data], dtype=np.int64)])
    fresh = np.concatenate([[True], breaks[starts[1:]] > breaks[ends[:-1]]])
    fresh[firsts[:-1][firsts[:-1] < n]] = True
    capital = (opening >= ord("A")) & (opening <= ord("Z"))
    following = data[np.minimum(starts + 1, len(data) - 1)]
    capital |= (opening == 0xC3) & (following >= 0x80) & (following <= 0x9E)
    name = capital & ~unit
    name[name] = ~np.isin(values[name], _hash_words(PLAIN_WHEN_CAPITAL))
    heads = np.flatnonzero(~_continued(data, starts, ends, firsts, number, name))
    if len(heads) < n:
        starts, ends = starts[heads], ends[np.append(heads[1:], n) - 1]
        longer = np.diff(np.append(heads, n)) > 1
        number, unit, name, fresh, values = (a[heads] for a in (number, unit, name, fresh, values))
        values[longer] = span_hashes(LOWER[data], starts[longer], ends[longer])
        firsts = np.searchsorted(starts, bounds)
    template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, values)))
    held = number | unit | name
    values = (values & ~np.uint64(1)) | name.astype(np.uint64)
    hashes = window_hashes(template, WINDOW_WORDS)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    heldup = np.concatenate([[0], np.cumsum(held)])
    slots = heldup[WINDOW_WORDS:] - heldup[:-WINDOW_WORDS]  # none if values of several words left too few places
    plain = np.concatenate([[0], np.cumsum(~held | (name & fresh))])
    enough = plain[WINDOW_WORDS:] - plain[:-WINDOW_WORDS] >= least_plain
    at = np.flatnonzero((owner[: len(hashes)] == owner[WINDOW_WORDS - 1 :]) & enough)
    position = at - firsts[owner[at]]
    return owner[at], position, hashes[at], _slot_lists(values[held].view(np.int64), heldup[at], slots[at])


def _continued(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, number: np.ndarray, name: np.ndarray
) -> np.ndarray:
    """Which words belong to the same number or name as the word before."""
    gap, digit = ends[:-1], lambda at: (data[at] >= ord("0")) & (data[at] <= ord("9"))
    point = (starts[1:] == gap + 1) & ((data[gap] == ord(".")) | (data[gap] == ord(","))) & digit(gap - 1)
    parts = np.concatenate([[0], np.cumsum(_PARTS_NAMES[data], dtype=np.int64)])
    close = parts[starts[1:]] == parts[gap]
    joined = np.concatenate([[False], (number[1:] & number[:-1] & point) | (name[1:] & name[:-1] & close)])
    joined[firsts[:-1][firsts[:-1] < len(starts)]] = False
    return joined


def _slot_lists(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)])
    picked = np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[picked] if len(picked) else np.zeros(0, np.int64)))


def _windows(texts: DataFrame, key: str, text: str, screen: np.ndarray | None = None) -> DataFrame:
    """Windows of both kinds; those of plain words have null slots.

    With a ``screen`` of the benchmark's windows, only those that may be among them are
    returned, so their plain words need not be counted again.
    """
    templates = partial(template_windows, least_plain=PLAIN_WORDS if screen is None else 0)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in byte_slices(batches, "text"):
            for windows in (copy_windows, templates):
                owner, position, hashes, *slots = windows(piece.column("text"))
                slots = slots[0] if slots else pa.nulls(len(hashes), pa.list_(pa.int64()))
                if screen is not None:
                    slot = hashes >> np.uint64(38)
                    hit = np.flatnonzero((screen[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1)
                    owner, position, hashes, slots = owner[hit], position[hit], hashes[hit], slots.take(pa.array(hit))
                ids = piece.column("id").take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(position), pa.array(hashes.view(np.int64)), slots], names=["id", "position", "window", "slots"]
                )

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        apply, f"id {kind}, position long, window long, slots array<bigint>"
    )


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, similarity, changed.

    Similarity is the share of the item's windows found in the document, at least 0.8.
    ``changed`` is false for a copy, in whatever case, and true where only the template
    matches and every placeholder value is replaced by the same other value throughout. Items
    with fewer than five words have no window and are never found. Items so dense in numbers
    and names that no five words hold three plain ones are found as copies only. Null texts
    are empty. Rows without a doc_id or item_id are left out, as they could not be named in
    the result.
    """
    from ledgerprep.config import materialise

    items = materialise(_windows(benchmark.where("item_id is not null"), "item_id", "text"))
    # At most one number for each slot of the bitmap, however large the benchmark is.
    taken = items.select(F.shiftrightunsigned("window", 38).alias("slot")).distinct().toArrow().column("slot").to_numpy()
    screen = np.zeros(_SCREEN_SLOTS // 8, np.uint8)
    np.bitwise_or.at(screen, taken >> 3, np.uint8(1) << (taken & 7).astype(np.uint8))

    found = _windows(docs.where("doc_id is not null"), "doc_id", text, screen)
    plain = F.col("slots").isNull().alias("plain")
    sizes = items.groupBy(F.col("id").alias("item_id"), plain).agg(F.countDistinct("position").alias("size"))
    item = items.select(F.col("id").alias("item_id"), F.col("position").alias("item_position"), "window", F.col("slots").alias("item_slots"))
    hits = materialise(
        found.join(item, "window").select(
            F.col("id").alias("doc_id"),
            "item_id",
            "item_position",
            (F.col("position") - F.col("item_position")).alias("shift"),
            "slots",
            "item_slots",
        )
    )
    copies = hits.where("slots <=> item_slots").groupBy("doc_id", "item_id", plain).agg(F.countDistinct("item_position").alias("found"))
    # One alignment meets each item window at most once, so its values stay few.
    pairs = F.array_distinct(F.flatten(F.collect_list(F.arrays_zip("item_slots", "slots"))))
    variants = (
        hits.where("slots is not null")
        .groupBy("doc_id", "item_id", "shift")
        .agg(F.countDistinct("item_position").alias("found"), pairs.alias("pairs"))
        .where(F.size("pairs") == F.size(F.array_distinct("pairs.item_slots")))
        .withColumn("names", F.filter("pairs", lambda pair: pair["slots"].bitwiseAND(1) == 1))
        .where(F.size("names") == F.size(F.array_distinct("names.slots")))
        .select("doc_id", "item_id", F.lit(False).alias("plain"), "found", F.lit(True).alias("changed"))
    )
    return (
        copies.withColumn("changed", F.lit(False))
        .unionByName(variants)
        .join(sizes, ["item_id", "plain"])
        .where(F.col("found") >= SIMILARITY * F.col("size"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.col("found") / F.col("size")).alias("similarity"), F.min("changed").alias("changed"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without those that contain a benchmark item; rows without a doc_id stay."""
    found = find_benchmark_items(docs, benchmark, text).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
