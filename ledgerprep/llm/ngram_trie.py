"""A language model of words, word pairs and word triples in a compact, memory-mapped trie.

Words are numbered by their 64-bit hash. The first level holds the words' hashes and counts.
On each further level every n-gram points to its successors: pointers and successors are
Elias-Fano sequences, and smoothed probabilities take one byte each. A level lies in files of
about equal size, built by separate tasks and mapped into memory by those that score texts;
the successors of a very frequent word are divided among several files.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.config import materialise
from ledgerprep.llm.elias_fano import EliasFano
from ledgerprep.llm.storage import mappable_path, write_file
from ledgerprep.llm.text_batches import LOWER, byte_slices, encoded, map_texts, span_hashes, word_spans

ORDER = 3
DISCOUNT = 0.5
SMOOTHING = 0.1

# Every text ends with this token.
END_WORD = np.uint64(0x5EED0E0D)

# Occurrences that one file of a level counts; a context with more is divided among files.
FILE_TOKENS = 1 << 21

_SLICE = 12_000_000
_STEP = 1 / 24  # of a decimal logarithm: one byte reaches from 1 down to 1e-10


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, the end token after each text included, and each text's first (one more at the end)."""
    data, bounds = encoded(texts)
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, bounds)
    return np.insert(span_hashes(data, starts, ends), firsts[1:], END_WORD), firsts + np.arange(len(firsts))


def _codes(share: np.ndarray) -> np.ndarray:
    """Probabilities in one byte each."""
    return np.clip(np.round(-np.log10(share) / _STEP), 0, 255).astype(np.uint8)


_DECODED = 10.0 ** (-_STEP * np.arange(256))


def _packed(values: np.ndarray) -> bytes:
    """Integers with their first bytes together, then their second bytes and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(content: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(content, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _file_plan(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Divide contexts that occur ``counts`` times among files.

    Returns each file's first context and the number of files that this context is divided
    among; it is 1 for files of whole contexts.
    """
    frequent = counts > FILE_TOKENS
    part = (np.cumsum(counts) - counts) // FILE_TOKENS
    opens = np.ones(len(counts), bool)
    opens[1:] = (part[1:] != part[:-1]) | frequent[1:] | frequent[:-1]
    first = np.flatnonzero(opens)
    pieces = np.where(frequent[first], -(-counts[first] // FILE_TOKENS), 1)
    return np.repeat(first, pieces), np.repeat(pieces, pieces)


def _by_file(file: np.ndarray, files: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by file, the files that occur, and where each begins in the order (one more at the end)."""
    small = file.astype(np.min_scalar_type(files))  # sorts faster
    order = np.argsort(small, kind="stable")
    found, edges = np.unique(small[order], return_index=True)
    return order, found, np.append(edges, len(order))


@dataclass
class Level:
    """The n-grams of one length: which file holds what, and totals of divided contexts.

    Contexts are the n-grams of the level before, by their place in it. All arrays have one
    entry a file (``before``: one more).
    """

    path: str
    vocabulary: int
    contexts: int
    first: np.ndarray
    pieces: np.ndarray
    before: np.ndarray | None = None
    share: np.ndarray | None = None
    spare: np.ndarray | None = None
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def file_of(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The file of each n-gram. Words are numbered by hash, so a range of numbers is a fair part of them."""
        last = np.searchsorted(self.first, context, side="right") - 1
        pieces = self.pieces[last]
        return last - pieces + 1 + np.maximum(word, 0) * pieces // self.vocabulary

    def contexts_in(self, file: int) -> int:
        if self.pieces[file] > 1:
            return 1
        return int(self.first[file + 1] if file + 1 < len(self.first) else self.contexts) - int(self.first[file])

    def set_totals(self, sizes: np.ndarray, tokens: np.ndarray) -> None:
        """Take over the number of n-grams of each file and of their occurrences."""
        self.before = np.concatenate([[0], np.cumsum(sizes)])
        _, context = np.unique(self.first, return_inverse=True)
        together = np.maximum(np.bincount(context, tokens), 1)[context]
        self.share = np.where(self.pieces > 1, tokens / together, 1.0)
        distinct = np.bincount(context, sizes)[context]
        self.spare = np.where(distinct > 0, DISCOUNT * distinct / together, 1.0)

    def write(self, file: int, keys: np.ndarray, n: np.ndarray) -> None:
        """Write a file from its sorted keys (context in the file times vocabulary, plus word) and their counts."""
        context, word = keys // self.vocabulary, keys % self.vocabulary
        contexts = self.contexts_in(file)
        pointers = np.searchsorted(context, np.arange(contexts + 1))
        distinct = np.diff(pointers)
        totals = np.bincount(context, n, minlength=contexts)
        # Each context's successors continue from the last value of the context before.
        used = np.flatnonzero(distinct)
        last = word[pointers[used + 1] - 1] + 1
        values = word + 1 + np.repeat(np.cumsum(last) - last, distinct[used])
        spare = np.where(distinct > 0, DISCOUNT * distinct / np.maximum(totals, 1), 1.0)
        codes = np.concatenate([_codes((n - DISCOUNT) / totals[context]), _codes(spare)])
        codes = np.concatenate([codes, np.zeros(-len(codes) % 8, np.uint8)])
        write_file(f"{self.path}-{file:06d}", [EliasFano.encode(pointers).tobytes(), EliasFano.encode(values).tobytes(), codes.tobytes()])

    def read(self, file: int) -> tuple[EliasFano, EliasFano, np.ndarray, np.ndarray]:
        """Pointers, successors, and the codes of successors and of contexts in a file."""
        if file not in self._open:
            held = np.asarray(np.memmap(mappable_path(f"{self.path}-{file:06d}"), np.uint64, "r"))
            pointers = EliasFano(held)
            successors = EliasFano(held[pointers.size :])
            codes = held[pointers.size + successors.size :].view(np.uint8)
            self._open[file] = pointers, successors, codes[: successors.length], codes[successors.length :]
        return self._open[file]

    def look_up(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What each n-gram adds to a word's probability, what its context leaves to shorter ones, and its place.

        An unknown context (-1) leaves everything to shorter ones. The place of an n-gram
        that is not in the level is -1.
        """
        gain, spare, place = np.zeros(len(word)), np.ones(len(word)), np.full(len(word), -1)
        known = np.flatnonzero(context >= 0)
        file = self.file_of(context[known], word[known])
        order, files, edges = _by_file(file, len(self.first))
        radix = self.vocabulary + 1  # unknown words count as word 0 here
        for number, begin_at, end_at in zip(files.tolist(), edges[:-1], edges[1:], strict=True):
            at = known[order[begin_at:end_at]]
            if self.pieces[number] > 1:
                spare[at] = self.spare[number]
            if self.before[number] == self.before[number + 1]:
                continue  # no successors, no file
            pointers, successors, gains, spares = self.read(number)
            # Each n-gram is looked up once, and in order, so that reads are close together.
            grams, which = np.unique((context[at] - self.first[number]) * radix + word[at] + 1, return_inverse=True)
            contexts = grams // radix
            target = grams - contexts * radix
            heads = np.concatenate([[True], contexts[1:] != contexts[:-1]])
            contexts, owner = contexts[heads], np.cumsum(heads) - 1
            begin = pointers.at(contexts)
            if self.pieces[number] == 1:
                spare[at] = _DECODED[spares[contexts]][owner[which]]
            # Successors are stored relative to the last one of the context before.
            offset = np.where(begin > 0, successors.at(np.maximum(begin - 1, 0)), 0)[owner]
            end = pointers.at(contexts + 1)[owner]
            found, equal = successors.successor(target + offset)
            equal &= (target > 0) & (found < end)
            gain[at] = np.where(equal, _DECODED[gains[np.where(equal, found, 0)]] * self.share[number], 0.0)[which]
            place[at] = np.where(equal, self.before[number] + found, -1)[which]
        return gain, spare, place


@dataclass
class NgramTrie:
    """A trie in a folder of shared storage; only totals of its files travel."""

    folder: str
    shard_bits: int
    words_before: np.ndarray
    tokens: int
    levels: list[Level] = field(default_factory=list)
    _words: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_words": {}}

    @property
    def vocabulary(self) -> int:
        return int(self.words_before[-1])

    def shard(self, hashes: np.ndarray) -> np.ndarray:
        """The file of each word."""
        return (hashes >> np.uint64(64 - self.shard_bits)).astype(np.int64)

    def words(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted word hashes of a file, and their counts."""
        if shard not in self._words:
            n = int(self.words_before[shard + 1] - self.words_before[shard])
            if n:
                held = np.asarray(np.memmap(mappable_path(f"{self.folder}/words-{shard:05d}"), np.uint64, "r"))
                self._words[shard] = (held[:n], held[n:])
            else:
                self._words[shard] = (np.zeros(0, np.uint64),) * 2
        return self._words[shard]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unknown) and count of each word, given distinct hashes in rising order."""
        numbers, counts = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        edges = np.searchsorted(self.shard(hashes), np.arange(len(self.words_before)))
        for shard in np.flatnonzero(np.diff(edges)):
            known, n = self.words(shard)
            if len(known):
                part = slice(edges[shard], edges[shard + 1])
                place = np.minimum(np.searchsorted(known, hashes[part]), len(known) - 1)
                hit = known[place] == hashes[part]
                numbers[part] = np.where(hit, self.words_before[shard] + place, -1)
                counts[part] = np.where(hit, n[place], 0)
        return numbers, counts

    def base_log10(self, counts: np.ndarray) -> np.ndarray:
        """Add-0.1 smoothed single-word log10 probabilities, with one unseen word in the vocabulary."""
        return np.log10((counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.vocabulary + 1)))

    def follow(self, numbers: np.ndarray, firsts: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability after the words before it, and the place of those words on the last level.

        ``numbers`` are the tokens' word numbers (-1 if unknown), ``chance`` their
        probabilities as single words. The place is -1 where a text has too few words before
        the token or the level lacks them.
        """
        place = numbers
        for level in [*self.levels, None]:
            context = np.concatenate([[-1], place[:-1]])
            context[firsts[:-1]] = -1
            if level:
                gain, spare, place = level.look_up(context, numbers)
                chance = gain + spare * chance
        return chance, context

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Token counts, base score and model score of whole texts."""
        tokens, firsts = token_hashes(texts)
        distinct, place = np.unique(tokens, return_inverse=True)
        numbers, counts = self.look_up(distinct)
        base = self.base_log10(counts)[place]
        chance, _ = self.follow(numbers[place], firsts, 10**base)
        total = lambda values: np.add.reduceat(values, firsts[:-1]) if len(texts) else values
        return {
            "n_tokens": np.diff(firsts),
            "n_known": total((counts[place] > 0).astype(np.int64)),
            "base_score": total(base),
            "score": total(np.log10(chance)),
        }


def build(docs: DataFrame, folder: str, text: str = "text") -> NgramTrie:
    """Count words, pairs and triples over all of ``docs`` and write the trie to ``folder``.

    Every n-gram is kept, also one seen once: most of a text's rarer ones are of that kind.
    """
    texts = docs.select(F.col(text).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in byte_slices(batches, "text", _SLICE):
            found, n = np.unique(token_hashes(piece.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    words = materialise(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
    bits = max(3, (int(total.words) >> 17).bit_length())  # about 250,000 words a file

    def write_words(key: tuple, table: pa.Table) -> pa.Table:
        hashes = table.column("word").to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        counts = table.column("n").to_numpy()[order]
        write_file(f"{folder}/words-{key[0].as_py():05d}", [hashes[order].tobytes(), counts.astype(np.uint64).tobytes()])
        return _written(key[0].as_py(), counts)

    shard = F.shiftrightunsigned("word", 64 - bits)
    written = words.groupBy(shard.alias("file")).applyInArrow(write_words, _WRITTEN).toArrow()
    sizes, _, plan = _gathered(written, 1 << bits)
    trie = NgramTrie(folder, bits, np.concatenate([[0], np.cumsum(sizes)]), int(total.tokens or 0))
    for length in range(2, ORDER + 1):
        if not len(plan[0]):
            break
        level = Level(f"{folder}/grams{length}", trie.vocabulary, int(sizes.sum()), *plan)
        sizes, tokens, plan = _gathered(_write_level(texts, trie, level), len(level.first))
        level.set_totals(sizes, tokens)
        trie.levels.append(level)
    return trie


_WRITTEN = "file long, size long, tokens long, first binary, pieces binary"


def _written(file: int, counts: np.ndarray) -> pa.Table:
    """What the driver needs to know of a file: its size and how the next level divides its n-grams."""
    first, pieces = _file_plan(counts)
    return pa.table(
        {"file": [file], "size": [len(counts)], "tokens": [int(counts.sum())], "first": [first.tobytes()], "pieces": [pieces.tobytes()]}
    )


def _gathered(written: pa.Table, files: int) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Sizes and token counts of a level's files, and the plan of the next level's."""
    rows = sorted(written.to_pylist(), key=lambda row: row["file"])
    sizes, tokens = np.zeros(files, np.int64), np.zeros(files, np.int64)
    for row in rows:
        sizes[row["file"]], tokens[row["file"]] = row["size"], row["tokens"]
    before = np.cumsum(sizes) - sizes
    none = [np.zeros(0, np.int64)]
    first = np.concatenate(none + [np.frombuffer(row["first"], np.int64) + before[row["file"]] for row in rows])
    return sizes, tokens, (first, np.concatenate(none + [np.frombuffer(row["pieces"], np.int64) for row in rows]))


def _write_level(texts: DataFrame, trie: NgramTrie, level: Level) -> pa.Table:
    """Count the n-grams one word longer than those of ``trie`` and write them as ``level``.

    Each task sends a file's n-grams as one row, counted within a slice of texts. No file
    gathers much more than FILE_TOKENS of them, however frequent a word is.
    """

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in byte_slices(batches, "text", _SLICE):
            tokens, firsts = token_hashes(piece.column("text"))
            distinct, place = np.unique(tokens, return_inverse=True)
            numbers = trie.look_up(distinct)[0][place]
            context = trie.follow(numbers, firsts, np.ones(len(numbers)))[1]
            known = np.flatnonzero(context >= 0)
            context, numbers = context[known], numbers[known]
            file = level.file_of(context, numbers)
            keys = (context - level.first[file]) * level.vocabulary + numbers
            order, files, edges = _by_file(file, len(level.first))
            for number, begin, end in zip(files.tolist(), edges[:-1], edges[1:], strict=True):
                found, n = np.unique(keys[order[begin:end]], return_counts=True)
                yield pa.RecordBatch.from_pylist(
                    [{"file": number, "keys": _packed(np.diff(found, prepend=0)), "counts": _packed(n.astype(np.uint32))}],
                    pa.schema([("file", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]),
                )

    def write_grams(key: tuple, table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(_unpacked(k, np.int64)) for k in table.column("keys").to_pylist()])
        counts = np.concatenate([_unpacked(c, np.uint32) for c in table.column("counts").to_pylist()])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        n = np.add.reduceat(counts[order].astype(np.int64), heads)
        level.write(key[0].as_py(), keys[heads], n)
        return _written(key[0].as_py(), n)

    listed = texts.mapInArrow(list_grams, "file long, keys binary, counts binary")
    # One partition a file, so that tasks do not grow with the number of files.
    return listed.repartition(len(level.first), "file").groupBy("file").applyInArrow(write_grams, _WRITTEN).toArrow()


def score_texts(docs: DataFrame, trie: NgramTrie, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns with n_tokens, n_known, base_score and score of every whole text.

    Scores are log10 probabilities. A null or empty text has only the end token.
    """
    return map_texts(docs, text, keep, "n_tokens long, n_known long, base_score double, score double", trie.score)
