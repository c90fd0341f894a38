"""Toxicity scores of whole documents from a factorization machine over hashed terms.

A term is a word or one of its first 5 to 8 bytes (so that inflected forms share a term),
hashed to one of 2^20 numbers. Besides a weight, each term has a short vector; the product of
two terms' vectors is the weight of their meeting in one document. That is how an insult next
to a group's name can count for more than the two by themselves.

The model is fitted on a bounded sample of labelled documents and applied to every document.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainledger.llm.frames import bounded_batches, byte_texts, remembered

BUCKETS = 1 << 20
STEMS = (5, 6, 7, 8)
#: Words a worker remembers before it starts afresh.
MEMO_WORDS = 400_000
# ASCII letters in lower case, all other ASCII as spaces; bytes of other letters stay.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def words(text: bytes) -> set[bytes]:
    """The distinct words of a text."""
    return set(text.translate(_LETTERS).split())


def term_ids(word: bytes) -> list[int]:
    """The hashed terms of one word."""
    return [zlib.crc32(t) % BUCKETS for t in {word, *(word[:n] + b"*" for n in STEMS if len(word) >= n)}]


@dataclass
class ToxicityModel:
    """Weights of the terms that matter; all others weigh nothing."""

    bias: float
    rows: dict[int, int]  # hashed term: its row in the next two
    weights: np.ndarray
    vectors: np.ndarray  # a row for each term

    def score(self, texts: list[bytes], neutral: set[bytes], telling: dict[bytes, np.ndarray]) -> np.ndarray:
        """Scores between 0 and 1. `neutral` and `telling` keep what is known of words, between calls.

        The sum over pairs of terms is half of |sum of vectors|^2 less the sum of |vector|^2,
        so each word adds one number and one vector.
        """
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            total = np.zeros(1 + self.vectors.shape[1])
            for word in sorted(words(text) - neutral):
                part = telling.get(word)
                if part is None:
                    part = self._part(word)
                    if part is None:
                        neutral.add(word)
                        continue
                    telling[word] = part
                total += part
            out[i] = self.bias + total[0] + 0.5 * (total[1:] @ total[1:])
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))

    def _part(self, word: bytes) -> np.ndarray | None:
        """What a word adds to a score; None for a word without a weighted term."""
        at = [self.rows[i] for i in term_ids(word) if i in self.rows]
        if not at:
            return None
        v = self.vectors[at]
        return np.concatenate([[self.weights[at].sum() - 0.5 * (v * v).sum()], v.sum(0)])


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels are never learned: crc32 of the id as text, modulo 5, is 0. False for a missing id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000, **how) -> ToxicityModel:
    """Fit the model on at most `max_documents` labelled documents outside the held-out fifth, taken by a hash of their ids.

    Only `doc_id` and `text` of `docs` and `doc_id` and `toxic` of `labels` are read; rows with a
    null id or label are not learned from. Without labels of both kinds, all documents score alike.
    """
    bounded_batches(docs.sparkSession)
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    known = known.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_documents)
    # The limit above bounds the side that is broadcast.
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(known), "doc_id").select("doc_id", "toxic", "text")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = cache(term_ids)
        for batch in batches:
            ids = [np.unique(np.fromiter(chain.from_iterable(map(known, words(t))), np.int32)).tobytes() for t in byte_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(ids, pa.binary())], ["doc_id", "toxic", "terms"])

    rows = sample.mapInArrow(terms, "doc_id long, toxic int, terms binary").toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    return fit([np.frombuffer(x, np.int32) for x in rows.column("terms").to_pylist()], rows.column("toxic").to_numpy().astype(float), **how)


def tells(found: np.ndarray, toxic: np.ndarray, share: float, evidence: float) -> np.ndarray:
    """Terms whose documents have three times the odds of being toxic that `share` gives, and surely so: by a log-likelihood ratio of at least `evidence`."""
    def part(seen: np.ndarray, due: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-9) / np.maximum(due, 1e-9))

    clean, due = found - toxic, found * share
    return (toxic * (1 - share) > 3 * clean * share) & (2 * (part(toxic, due) + part(clean, found - due)) >= evidence)


def fit(documents: list[np.ndarray], toxic: np.ndarray, factors: int = 4, evidence: float = 25.0, epochs: int = 30, batch: int = 256,
        rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> ToxicityModel:
    """Fit by AdaGrad in small batches on the terms that tell something.

    These are the terms that go with a label by themselves, and those that do so in the
    documents that hold one of the former: the second kind matters through its interactions.
    Equal documents count once, so that a much copied one doesn't make its words look telling.
    """
    first = {(x.tobytes(), y): i for i, (x, y) in reversed(list(enumerate(zip(documents, toxic))))}
    documents, toxic = [documents[i] for i in sorted(first.values())], toxic[sorted(first.values())]
    share = float(np.clip(toxic.mean(), 1e-3, 1 - 1e-3)) if len(toxic) else 1e-3
    bias = float(np.log(share / (1 - share)))

    def told(chosen: np.ndarray) -> np.ndarray:
        """The terms that tell something within some of the documents."""
        found, bad = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for i in chosen:
            found[documents[i]] += 1
            bad[documents[i]] += toxic[i]
        return tells(found, bad, float(toxic[chosen].mean()) if len(chosen) else share, evidence)

    alone = told(np.arange(len(documents)))
    terms = np.flatnonzero(alone | told(np.array([i for i, x in enumerate(documents) if alone[x].any()], int)))
    if not len(terms):
        return ToxicityModel(bias, {}, np.empty(0), np.empty((0, factors)))
    at = np.full(BUCKETS, -1, np.int32)
    at[terms] = np.arange(len(terms))
    documents = [x[x >= 0] for x in (at[d] for d in documents)]
    random = np.random.default_rng(seed)
    w = np.concatenate([np.zeros((len(terms), 1)), random.normal(0, 0.01, (len(terms), factors))], 1)
    past, past_bias = np.full_like(w, 1e-3), 1e-3
    for _ in range(epochs):
        order = random.permutation(len(documents))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            rows, doc = np.concatenate([documents[i] for i in chosen]), np.repeat(np.arange(len(chosen)), [len(documents[i]) for i in chosen])
            own = w[rows]
            sums = np.zeros((len(chosen), 1 + factors))
            np.add.at(sums, doc, own)
            squares = np.bincount(doc, (own[:, 1:] ** 2).sum(1), len(chosen))
            z = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)
            off = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic[chosen]) / len(chosen)
            slope = decay * w
            np.add.at(slope, rows, off[doc, None] * np.concatenate([np.ones((len(rows), 1)), sums[doc, 1:] - own[:, 1:]], 1))
            past += slope ** 2
            w -= rate * slope / np.sqrt(past)
            past_bias += off.sum() ** 2
            bias -= rate * off.sum() / np.sqrt(past_bias)
    return ToxicityModel(float(bias), {int(t): i for i, t in enumerate(terms)}, w[:, 0], w[:, 1:])


def with_toxicity(docs: DataFrame, model: ToxicityModel, out: str = "toxicity") -> DataFrame:
    """Every row of `docs` with its score in column `out`, which replaces a column of that name.

    Only `text` is looked at; a null or empty text scores like a document without any known
    term. Equal texts score equally.
    """
    bounded_batches(docs.sparkSession)
    docs, own = docs.drop(out), uuid.uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neutral, telling = remembered(("words of a toxicity model", own), lambda: (set(), {}))
        for batch in batches:
            if len(neutral) + len(telling) > MEMO_WORDS:
                neutral.clear()
                telling.clear()
            scores = model.score(byte_texts(batch.column("text")), neutral, telling)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, out])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(out, T.DoubleType())]))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that learned from the labels outside the held-out fifth.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = with_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
