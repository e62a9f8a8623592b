"""Quality classifier by importance resampling with hashed n-gram models.

Two generative models of hashed n-grams, one of good labelled texts and one of
the whole corpus, weigh every document by how much likelier the first makes
it.  Gumbel noise on the log weights turns a top-k choice into sampling without
replacement.  How many documents are taken follows from labelled texts that the
target model has not seen: as many as reach the low end of their draws.

Single insults hardly move these weights, so a second ratio looks for them: how
much more often each word is in labelled toxic texts than in the corpus.  Texts
with more of such words than nearly all good ones are not taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.flat_text import FlatText, blocks, hand_back, mix, once_per_text, places
from llm.stages import documents, keep_rows

BUCKETS = 1 << 14
#: At most this many labelled texts, chosen by a hash of their id, train the target model, and as many the toxic words.
LABELLED_ROWS = 20_000
#: Quantile of the draws of held-out good texts that marks their low end.
LOW_END = 0.01
#: A document's mean log ratio counts as this many observations, so short and long texts compare.
OBSERVATIONS = 200.0
PRIOR_GRAMS = 30
#: Words of fewer labelled toxic texts say little about other texts.
TOXIC_TEXTS = 5
#: A word's share of the toxic texts leans on its share of the corpus as if by so many texts more.
LEANING = 50.0


class Model(NamedTuple):
    """Log ratios of the n-gram buckets, words of toxic texts with their weights, the least draw and the highest toxicity that are taken."""

    ratios: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    least: float = -np.inf
    most: float = np.inf


def hashed_grams(flat: FlatText) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams and the text of each: byte triples, and whether a word repeats one of the two before it."""
    data = flat.data.astype(np.uint64)
    triples = mix((data[:-2] << np.uint64(16)) | (data[1:-1] << np.uint64(8)) | data[2:]) % np.uint64(BUCKETS - 2) if len(data) > 2 else data[:0]
    owner = np.repeat(np.arange(flat.n), flat.end - flat.start + 1)[: len(triples)]
    start, end = flat.words()
    words, text = flat.span_hash(start, end), flat.text_of(start)
    again = np.zeros(len(words), bool)
    for back in (1, 2):
        again[back:] |= (words[back:] == words[:-back]) & (text[back:] == text[:-back])
    return np.concatenate((triples.astype(np.int64), BUCKETS - 2 + again)), np.concatenate((owner, text))


def good_examples(labels: DataFrame) -> DataFrame:
    """Ids of the labelled documents of good quality that are not toxic."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.withColumn("good", F.lit(True))


def fit(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log ratio of the target and the corpus model for every bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            chosen = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for first, texts in blocks(batch.column(0)):
                bucket, owner = hashed_grams(FlatText(texts))
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                total[1] += np.bincount(bucket[chosen[first + owner]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total[0]), pa.array(total[1])], names=["bucket", "corpus", "target"])
        hand_back()

    marked = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left").select("text", "good")
    counts = np.zeros((2, BUCKETS))
    rows = marked.mapInArrow(count, "bucket long, corpus long, target long").groupBy("bucket").agg(F.sum("corpus"), F.sum("target")).collect()
    for bucket, corpus, target in rows:
        counts[:, bucket] = corpus, target
    if not counts[1].any():
        return np.zeros(BUCKETS)
    # The target model leans on the corpus where it has seen little.
    corpus = (counts[0] + 1) / (counts[0] + 1).sum()
    target = (counts[1] + 1000 * corpus) / (counts[1].sum() + 1000)
    return np.log(target / corpus)


def draws(batch: pa.RecordBatch, ratio: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log weight of each row (doc_id, text), and that weight with Gumbel noise fixed by the id."""
    weights = [np.zeros(0)]
    for _, texts in blocks(batch.column(1)):
        flat = FlatText(texts)
        bucket, owner = hashed_grams(flat)
        total = np.bincount(owner, ratio[bucket], minlength=flat.n)
        weights.append(OBSERVATIONS * total / (np.bincount(owner, minlength=flat.n) + PRIOR_GRAMS))
    ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    uniform = (mix(ids + np.uint64(0x5EED)) >> np.uint64(11)).astype(float) / 2**53 + 2.0**-54
    weight = np.concatenate(weights)
    return weight, weight - np.log(-np.log(uniform))


def texts_with(docs: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """How many texts have each ``word`` (hashed), of all words or only the ``known`` ones."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in blocks(batch.column(0)):
                flat = FlatText(texts, lower=True)
                start, end = flat.words()
                words, text = flat.span_hash(start, end), flat.text_of(start)
                if sent.value is not None:
                    listed = places(words, sent.value) >= 0
                    words, text = words[listed], text[listed]
                found, n = np.unique(words[once_per_text(words, text)[0]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])
        hand_back()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def toxic_words(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words that several labelled toxic texts share, ascending, and the weight of each.

    The weight is the squared log of how much more often toxic texts have the
    word than all texts do, so a single telling word outweighs many vague ones.
    """
    ids = labels.where("toxic = 1 AND doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    toxic = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    shared = texts_with(toxic).where(F.col("n") >= TOXIC_TEXTS).toArrow()
    words, n = shared["word"].to_numpy().view(np.uint64), shared["n"].to_numpy()
    if not len(words):
        return words, np.zeros(0)
    order = np.argsort(words)
    words, n = words[order], n[order]
    counted, usual = texts_with(docs, words).toArrow(), np.zeros(len(words))
    usual[places(counted["word"].to_numpy().view(np.uint64), words)] = counted["n"].to_numpy() / docs.count()
    return words, np.maximum(0, np.log((n + LEANING * usual) / (toxic.count() + LEANING) / usual)) ** 2


def toxicity(batch: pa.RecordBatch, model: Model) -> np.ndarray:
    """Mean weight of the known words of each row (doc_id, text)."""
    found = [np.zeros(0)]
    for _, texts in blocks(batch.column(1)) if len(model.words) else ():
        flat = FlatText(texts, lower=True)
        start, end = flat.words()
        at, text = places(flat.span_hash(start, end), model.words), flat.text_of(start)
        at, text = at[at >= 0], text[at >= 0]
        found.append(np.bincount(text, model.weights[at], minlength=flat.n) / (np.bincount(text, minlength=flat.n) + PRIOR_GRAMS))
    return np.concatenate(found) if len(model.words) else np.zeros(batch.num_rows)


def weigh(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``log_weight``, ``draw`` and ``toxicity`` of every row."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = *draws(batch, sent.value.ratios), toxicity(batch, sent.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, values)], names=["doc_id", "log_weight", "draw", "toxicity"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, log_weight double, draw double, toxicity double")


def fitted(docs: DataFrame, labels: DataFrame) -> Model:
    """The model of ``docs``, with limits from labelled good texts that the target model has not seen."""
    good = good_examples(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 1
    ratios = fit(docs, good.where(~held_out))
    if not ratios.any():
        return Model(ratios, np.zeros(0, np.uint64), np.zeros(0))
    model = Model(ratios, *toxic_words(docs, labels))
    examples = weigh(docs.join(F.broadcast(good.where(held_out)), "doc_id", "left_semi"), model)
    low, middle, most = examples.agg(F.percentile("draw", LOW_END), F.percentile("draw", 0.5), F.percentile("toxicity", 1 - LOW_END)).first()
    # The labelled texts are few beside the corpus, so its tail may reach as far again.
    return model if low is None else model._replace(least=2 * low - middle, most=most)


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``log_weight``, ``draw`` and whether the document is ``kept``, for every row of ``docs``.

    ``kept`` marks the top k draws, where k is the number of documents that
    reach the least draw expected of good texts (see ``fitted``), without those
    that are more toxic than nearly all good texts.  Without any good text every
    document is kept.  Empty and null texts weigh next to nothing either way.
    """
    model = fitted(docs, labels)
    kept = (F.col("draw") >= F.lit(float(model.least))) & (F.col("toxicity") <= F.lit(float(model.most)))
    return weigh(docs, model).withColumn("kept", kept).drop("toxicity")


def keep_sampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``resample`` keeps, without a join."""
    model = fitted(docs, labels)
    return keep_rows(docs, lambda batch: (draws(batch, model.ratios)[1] >= model.least) & (toxicity(batch, model) <= model.most))


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document and whether the draw keeps it."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
