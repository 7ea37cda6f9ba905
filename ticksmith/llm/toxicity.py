"""Toxic documents and the sentences that make them so, learnt from labels of whole documents.

Multiple-instance learning: a document is toxic if any of its sentences is. A linear model scores each
sentence by its words and their beginnings, and in part by those of the text around it, and noisy-or
joins the sentences: P(document) = 1 - product of (1 - P(sentence)). The gradient of the document's label runs through
noisy-or to the sentences, so sentences are learnt without labels of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ticksmith.llm import textbytes
from ticksmith.llm.frames import map_arrow

THRESHOLD = 0.7
SAMPLE_DOCUMENTS = 20_000
MOST_FEATURES = 20_000
CONTEXT = 0.3  # share of a sentence's evidence that comes from its whole text
PENALTY = 2e-3
MISSED = 5.0  # what a missed toxic document costs, in false alarms
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes; they carry over to words that the sample lacks

_SPOT = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("score", DoubleType())])
_FOUND = [StructField("score", DoubleType()), StructField("sentences", ArrayType(_SPOT))]
_LETTER = np.zeros(256, dtype=bool)
_LETTER[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_END = np.zeros(256, dtype=bool)
_END[[10, 13, 33, 46, 63]] = True  # line ends and . ! ?


@dataclass(frozen=True)
class SentenceModel:
    """Weights of the features that matter, by sorted hash, and the bias of a sentence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class Sentences:
    """A batch of texts cut into sentences at line ends and . ! ?"""

    features: list[tuple[np.ndarray, np.ndarray]]  # (hashes, numbers of their words)
    word: np.ndarray  # sentence of each word
    text: np.ndarray  # text of each sentence
    starts: np.ndarray  # first byte of each sentence in its text
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Sentences":
        data, offsets = textbytes.flat(column)
        data = textbytes.lower(data)
        starts, ends, first = textbytes.word_bounds(data, offsets, _LETTER)
        text = np.repeat(np.arange(len(column)), np.diff(first))
        breaks = np.concatenate([[0], np.cumsum(_END[data])])[starts]
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (breaks[1:] != breaks[:-1]) | (text[1:] != text[:-1])
        hashes = textbytes.RollingHash(data)
        features = [(hashes.of(starts, ends), np.arange(len(starts)))]
        for size in BEGINNINGS:
            longer = np.flatnonzero(ends - starts > size)
            features.append((hashes.of(starts[longer], starts[longer] + size) + np.uint64(size), longer))
        heads = np.flatnonzero(new)
        last = np.append(heads[1:], len(starts))[:len(heads)] - 1
        owner = text[heads]
        return cls(features, np.cumsum(new) - 1, owner, starts[heads] - offsets[owner], ends[last] - offsets[owner])

    def hits(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sentence, place in the sorted array `wanted`) of each wanted feature of each word of a text.

        A word that a text repeats counts where it stands first, so repetition alone proves nothing.
        """
        own = self.features[0][0]
        order = np.lexsort((own, self.text[self.word]))
        once = np.zeros(len(own), dtype=bool)
        once[order] = (np.diff(own[order], prepend=~own[order[:1]]) != 0) | (np.diff(self.text[self.word[order]], prepend=-1) != 0)
        found = [(np.empty(0, dtype=np.int64),) * 2]
        for hashed, word in self.features if len(wanted) else []:
            at = np.minimum(np.searchsorted(wanted, hashed), len(wanted) - 1)
            hit = np.flatnonzero((wanted[at] == hashed) & once[word])
            found.append((self.word[word[hit]], at[hit]))
        sentence, feature = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(sentence, kind="stable")
        return sentence[order], feature[order]


def train(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> SentenceModel:
    """Fit the model on a bounded sample of labelled documents, half of it toxic where possible.

    `labels` has doc_id and toxic (0 or 1); other values are left out. Classes are weighted back to
    their true shares. Without labels of both kinds every score is 0.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("long").alias("_toxic"))
    totals = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    half = sample_documents // 2
    picked = [known.where(F.col("_toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(half) for kind in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))  # at most sample_documents rows
    texts = documents.select("doc_id", "text").join(sample, "doc_id").select("text", "_toxic")
    share = [min(totals.get(kind, 0), half) for kind in (0, 1)]
    if not all(share):
        return SentenceModel(np.empty(0, np.uint64), np.empty(0), -50.0)
    lift = (F.col("toxic") / share[1]) / ((F.col("clean") + 1) / share[0])
    chosen = (texts.transform(map_arrow, _count_features, "feature long, toxic long, clean long").groupBy("feature")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= 3) & (lift > 2))
              .orderBy(F.desc(F.col("toxic") * F.log(lift)), "feature").limit(MOST_FEATURES).select("feature").toArrow())
    wanted = np.sort(chosen.column("feature").to_numpy().view(np.uint64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.chunks(batches):
            cut = Sentences.of(batch.column("text"))
            sentence, feature = cut.hits(wanted)
            bounds = np.searchsorted(cut.text[sentence], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_toxic"), pa.array(np.bincount(cut.text, minlength=batch.num_rows)),
                 *(pa.array([x[a:b].tolist() for a, b in zip(bounds, bounds[1:])], pa.list_(pa.int64())) for x in (sentence, feature))],
                names=["toxic", "total", "sentences", "features"])

    rows = texts.transform(map_arrow, find, "toxic long, total long, sentences array<long>, features array<long>").toArrow()
    return _fit(rows.combine_chunks(), wanted, {kind: totals[kind] / share[kind] for kind in (0, 1)})


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of each batch have a feature."""
    for batch in textbytes.chunks(batches):
        cut, toxic = Sentences.of(batch.column("text")), batch.column("_toxic").to_numpy()
        for hashed, word in cut.features:
            text = cut.text[cut.word[word]]
            order = np.lexsort((text, hashed))
            hashed, text = hashed[order], text[order]
            once = np.ones(len(order), dtype=bool)
            once[1:] = (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])
            feature, place = np.unique(hashed[once], return_inverse=True)
            counts = [np.bincount(place, toxic[text[once]] == kind, minlength=len(feature)).astype(np.int64) for kind in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(feature.view(np.int64)), *map(pa.array, counts)],
                                             names=["feature", "toxic", "clean"])


def _fit(rows: pa.Table, wanted: np.ndarray, class_weight: dict[int, float]) -> SentenceModel:
    """Choose features by a fit with an L1 penalty, which shrinks all weights, and fit those again without it."""
    label, total = rows.column("toxic").to_numpy(), rows.column("total").to_numpy()
    lists = rows.column("features").to_pylist()
    document = np.repeat(np.arange(len(label)), [len(x) for x in lists])
    feature = np.array([f for x in lists for f in x], dtype=np.int64)
    number = np.array([s for x in rows.column("sentences").to_pylist() for s in x], dtype=np.int64)
    importance = np.where(label == 1, MISSED * class_weight[1], class_weight[0])
    for penalty in (PENALTY, 0.0):
        values, bias = _weights(label, total, document, number, feature, importance / importance.sum(), len(wanted), penalty)
        kept = values > 0.01
        wanted, values = wanted[kept], values[kept]
        held = kept[feature]
        document, number, feature = document[held], number[held], (np.cumsum(kept) - 1)[feature[held]]
    return SentenceModel(wanted, values, bias)


def _weights(label: np.ndarray, total: np.ndarray, document: np.ndarray, number: np.ndarray, feature: np.ndarray, importance: np.ndarray,
             size: int, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of greatest weighted likelihood of the labels, by proximal Adam steps.

    Each hit is a feature in a sentence (`number`) of a document; `total` has the sentences of each document.
    """
    pairs, sentence = np.unique(np.stack([document, number], axis=1), axis=0, return_inverse=True)
    owner = pairs[:, 0]
    plain = total - np.bincount(owner, minlength=len(label))  # sentences without any hit
    values, bias = np.zeros(size), -6.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        _, gradient = loss(values, bias, label, plain, owner, document, sentence, feature, importance)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        rate = 0.1 / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-5)
        change = rate * mean / (1 - 0.9 ** step)
        values = np.maximum(values - change[:-1] - rate[:-1] * penalty, 0)  # a word can only make a sentence worse
        bias -= change[-1]
    return values, float(bias)


def loss(values: np.ndarray, bias: float, label: np.ndarray, plain: np.ndarray, owner: np.ndarray, document: np.ndarray,
         sentence: np.ndarray, feature: np.ndarray, importance: np.ndarray) -> tuple[float, np.ndarray]:
    """Weighted negative log-likelihood of the labels under noisy-or, and its gradient by weights and bias."""
    own = np.bincount(sentence, values[feature], minlength=len(owner))
    score = bias + (1 - CONTEXT) * own + CONTEXT * np.bincount(owner, own, minlength=len(label))[owner]
    # minus the logarithm of the chance that all sentences are clean
    clean = np.bincount(owner, np.logaddexp(0, score), minlength=len(label)) + plain * np.logaddexp(0, bias)
    toxic = np.maximum(-np.expm1(-clean), 1e-12)
    pull = np.where(label == 1, -np.exp(-clean) / toxic, 1.0) * importance
    slope = pull[owner] / (1 + np.exp(-score))
    around = np.bincount(owner, slope, minlength=len(label))
    gradient = np.append(np.bincount(feature, (1 - CONTEXT) * slope[sentence] + CONTEXT * around[document], minlength=len(values)),
                         slope.sum() + (pull * plain).sum() / (1 + np.exp(-bias)))
    return float(np.sum(importance * np.where(label == 1, -np.log(toxic), clean))), gradient


def score(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """Add `score` (0 to 1) and `sentences` to the documents.

    `sentences` lists those that are more likely toxic than not: start and end in bytes of the text,
    and score. A text without words, null or empty, scores 0.
    """
    spot = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textbytes.chunks(batches):
            cut = Sentences.of(batch.column("text"))
            sentence, feature = cut.hits(model.features)
            own = np.bincount(sentence, model.weights[feature], minlength=len(cut.text))
            around = np.bincount(cut.text, own, minlength=batch.num_rows)[cut.text]
            total = model.bias + np.where(own > 0, (1 - CONTEXT) * own + CONTEXT * around, 0)
            scores = np.abs(np.expm1(-np.bincount(cut.text, np.logaddexp(0, total), minlength=batch.num_rows)))
            spots: list[list] = [[] for _ in range(batch.num_rows)]
            for s in np.flatnonzero(total > 0).tolist():
                spots[cut.text[s]].append({"start": int(cut.starts[s]), "end": int(cut.ends[s]),
                                           "score": float(1 / (1 + np.exp(-total[s])))})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(spots, spot)],
                                             names=[*batch.schema.names, "score", "sentences"])

    return documents.transform(map_arrow, judge, StructType([*documents.schema.fields, *_FOUND]))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def digest(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) of every document."""
    model = train(documents, labels.where(~held_out()))
    return (score(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences"))
