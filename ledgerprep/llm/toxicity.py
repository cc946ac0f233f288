"""Toxicity scores from subword-bag embeddings and a linear softmax.

Every character n-gram of a word (with its word boundaries) hashes to an embedding; a
passage of a few words is the average of its n-gram embeddings, and a linear softmax over
that average gives the passage's class scores. Embeddings and softmax are trained together
in numpy. A misspelt or newly inflected word shares most of its n-grams with words seen in
training, so it lands near them.

A document is as toxic as its worst passage: one insult in a long text is not averaged away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerprep.llm.labelled import labelled_sample
from ledgerprep.llm.text_batches import map_texts

NGRAM_SIZES = (3, 4, 5, 6)
PASSAGE_WORDS = 4
BUCKETS = 1 << 17
DIMENSIONS = 8

# Training reads at most this many labelled documents of each class, none longer than the limit.
SAMPLE_PER_CLASS = 600
SAMPLE_TEXT_CHARS = 5_000

# How much more the highest-scoring passages count by the end of training.
SHARPEN = 5

# Every character takes part in n-grams of four sizes, so slices are kept short.
_SLICE_BYTES = 1_000_000

_EDGE = 0  # stands for everything that is not part of a word
_LETTER = np.ones(0x110000, dtype=bool)
_LETTER[:128] = [chr(i).isalnum() for i in range(128)]
_LETTER[0x80:0xC0] = False  # control characters, no-break space and Latin-1 punctuation
_LETTER[0x2000:0x2070] = False  # general punctuation
_LETTER[0x3000:0x3004] = False  # ideographic space and full stops
_STEP = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Passages:
    """Texts cut into passages of consecutive words, as positions in one code point array."""

    codes: np.ndarray
    starts: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Passages:
        lowered = [(t or "").lower() for t in texts.to_pylist()]
        codes = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in lowered])
        letters = _LETTER[codes]
        codes = np.where(letters, codes, _EDGE).astype(np.uint32)
        words = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
        if len(letters) and letters[0]:
            words = np.concatenate([[0], words])
        # A passage begins at every PASSAGE_WORDS-th word of a text, and at the text itself.
        first = np.searchsorted(words, np.concatenate([[0], ends[:-1]]))
        counts = np.diff(np.concatenate([first, [len(words)]]))
        rank = np.arange(len(words)) - np.repeat(first, counts)
        later = words[(rank % PASSAGE_WORDS == 0) & (rank > 0)]
        starts = np.sort(np.concatenate([[0], ends[:-1], later]))
        return cls(codes, starts, np.searchsorted(starts, np.concatenate([[0], ends])))

    def ngrams(self):
        """For each n-gram size: where n-grams begin and the embedding bucket of each."""
        inner = np.concatenate([[0], np.cumsum(self.codes == _EDGE, dtype=np.int32)])
        # Word boundaries count as a character, so an n-gram may begin or end with one.
        padded = np.concatenate([[_EDGE], self.codes]).astype(np.uint32)
        gaps = np.concatenate([[0, 1], 1 + inner[1:]])
        hashed = padded.copy()
        for size in range(2, max(NGRAM_SIZES) + 1):
            n = len(padded) - size + 1
            if n <= 0:
                return
            hashed = hashed[:n] * _STEP + padded[size - 1 :]
            if size in NGRAM_SIZES:
                at = np.flatnonzero(gaps[size - 1 : size - 1 + n] == gaps[1 : 1 + n])
                buckets = ((hashed[at] + np.uint32(size)) * _SPREAD) >> np.uint32(32 - 17)
                # An n-gram that opens with a boundary belongs to the word after it.
                yield np.minimum(at, len(self.codes) - 1), buckets.astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: the toxic-minus-clean score of every bucket, and the offset."""

    bucket_scores: np.ndarray
    offset: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; a text without words gets the offset's."""
        passages = Passages.of(texts)
        total = np.zeros(len(passages.codes), np.float32)
        count = np.zeros(len(passages.codes), np.float32)
        for at, buckets in passages.ngrams():
            total[at] += self.bucket_scores[buckets]
            count[at] += 1
        if not len(texts):
            return np.zeros(0)
        means = np.add.reduceat(total, passages.starts) / np.maximum(1, np.add.reduceat(count, passages.starts))
        worst = np.maximum.reduceat(means, passages.per_text[:-1])
        return 1 / (1 + np.exp(-(worst.astype(np.float64) + self.offset)))


def train(texts: pa.Array, labels: np.ndarray, steps: int = 60, rate: float = 0.3, seed: int = 11) -> ToxicityModel:
    """Fit embeddings and softmax weights together by gradient steps over the whole sample.

    A document's score is the average of its passages' scores, weighted towards the highest:
    the weights sharpen as scores separate, so the gradient moves to the passages that make
    a document toxic. Needs both classes; with only one the model is constant.
    """
    labels = np.asarray(labels, np.float64)
    if not len(labels) or labels.min() == labels.max():
        share = labels.mean() if len(labels) else 0.0
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 4.0 if share > 0.5 else -4.0)
    passages = Passages.of(texts)
    found = list(passages.ngrams())
    buckets = np.concatenate([b for _, b in found])
    owner = np.concatenate([np.searchsorted(passages.starts, at, side="right") - 1 for at, _ in found]).astype(np.int32)
    n_passages, heads = len(passages.starts), passages.per_text[:-1]
    document = np.repeat(np.arange(len(labels)), np.diff(passages.per_text))
    sizes = np.maximum(1, np.bincount(owner, minlength=n_passages))
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)

    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 1e-3, (BUCKETS, DIMENSIONS))
    softmax = random.normal(0, 0.5, (2, DIMENSIONS))
    offset = np.full(1, -3.0)  # nothing known yet: clean
    parameters = (embeddings, softmax, offset)
    momenta = [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        direction = softmax[1] - softmax[0]
        scores = np.bincount(owner, (embeddings @ direction)[buckets], minlength=n_passages) / sizes
        peak = np.maximum.reduceat(scores, heads)
        weight = np.exp((scores - peak[document]) * (1 + SHARPEN * step / steps))
        weight /= np.add.reduceat(weight, heads)[document]
        logits = np.add.reduceat(weight * scores, heads) + offset[0]
        error = (1 / (1 + np.exp(-logits)) - labels) * balance
        by_bucket = np.bincount(buckets, (error[document] * weight / sizes)[owner], minlength=BUCKETS)
        pull = by_bucket @ embeddings
        gradients = (by_bucket[:, None] * direction, np.stack([-pull, pull]), np.array([error.sum()]))
        for p, g, m in zip(parameters, gradients, momenta, strict=True):
            # One scale for a whole matrix: n-grams that many documents need move furthest,
            # those seen once hardly at all.
            m += 0.2 * (g - m)
            p -= rate * m * (5 if p is offset else 1 / (np.abs(m).max() + 1e-12))
    return ToxicityModel((embeddings @ (softmax[1] - softmax[0])).astype(np.float32), float(offset[0]))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents (``labels``: doc_id, toxic).

    Labels of long, null and missing texts are left out before the sample is taken, so that
    it is full whenever enough usable ones exist.
    """
    short = docs.where(f"char_length(text) <= {SAMPLE_TEXT_CHARS}").select("doc_id", "text")
    sample = labelled_sample(short, labels, "toxic", SAMPLE_PER_CLASS).select("text", "label").toArrow()
    return train(sample.column("text").combine_chunks(), sample.column("label").to_numpy())


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns with ``score``, the probability that the whole text is toxic.

    Null and empty texts have no passage with words and get the model's constant score.
    """
    return map_texts(docs, text, keep, "score double", lambda texts: {"score": model.probabilities(texts)}, _SLICE_BYTES)


def keep_clean(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, all columns as they were."""
    work = lambda texts: {"__toxicity": model.probabilities(texts)}
    scored = map_texts(docs, text, docs.columns, "__toxicity double", work, _SLICE_BYTES)
    return scored.where(F.col("__toxicity") < limit).drop("__toxicity")
