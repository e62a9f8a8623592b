"""Language-model scoring by cross-entropy difference.

A target model, of good labelled texts, and a background model, of the whole
corpus, are word bigram models over one vocabulary.  A document's score is the
mean over its words of how many nats fewer the target model needs.  Neither
model knows the document that it scores, so labelled texts gain nothing from
their label.

Every word and every word pair has a count of its own, under a 64-bit hash, so
the models grow with the corpus.  Documents are dealt into blocks of a few
megabytes.  Each block sends its own counts, sorted by hash, to the tasks that add
them up, and gets the sums back in the same order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.flat_text import BASE, FlatText, mix
from llm.importance_sampling import good_examples
from llm.stages import documents, sent_whole

PAIR_SHARE = 0.6
#: The target model counts so many words more, spread as in the corpus, and so many more after each word.
LEANING = 1000.0
PAIR_LEANING = 500.0
#: Bytes of text in a block, and the blocks whose counts make one part to add up.
BLOCK = 4 << 20
BLOCKS_A_PART = 4


def entries(flat: FlatText) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased), then of each word with the one before it; the text of each word; whether a word has one before it."""
    start, end = flat.words()
    words, text = flat.span_hash(start, end), flat.text_of(start)
    follows = np.append(False, text[1:] == text[:-1])[: len(text)]
    pairs = mix(words[:-1] * np.uint64(BASE) + words[1:])[follows[1:]]
    return np.concatenate((words, pairs)), text, follows


def flat_block(table: pa.Table) -> tuple[FlatText, np.ndarray]:
    """The texts of a block (in the order of the table) and which of them are good."""
    texts = [x or b"" for x in table["text"].cast(pa.large_binary()).to_pylist()]
    return FlatText(texts, lower=True), table["good"].to_numpy().astype(bool)


def distinct_entries(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different entries of a block, after a 0 that stands for all words, and the place of each of ``keys`` among them."""
    found, which = np.unique(np.maximum(keys, 1), return_inverse=True)
    return np.concatenate((np.zeros(1, np.uint64), found)), which + 1


def packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes side by side, then their second ones and so on, compressed."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    """The numbers of each row."""
    size = np.dtype(kind).itemsize
    flat = (np.frombuffer(zstandard.decompress(x), np.uint8) for x in column.to_pylist())
    return [np.ascontiguousarray(x.reshape(size, -1).T).view(kind).ravel() for x in flat]


def count_block(table: pa.Table, parts: int) -> pa.Table:
    """How often a block has each entry, in good texts and in all: a row for each part of the range of hashes."""
    flat, good = flat_block(table)
    keys, text, follows = entries(flat)
    found, which = distinct_entries(keys)
    chosen = which[good[np.append(text, text[follows])]]
    counts = np.stack([np.bincount(x, minlength=len(found)) for x in (chosen, which)]).astype("<u4")
    counts[:, 0] = good[text].sum(), len(text)
    part = (found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    spans = list(zip(first.tolist(), [*first[1:].tolist(), len(found)]))
    rows = {"part": part[first].astype(np.int64), "block": np.full(len(first), table["block"][0].as_py())}
    for name, values in (("entries", found.astype("<u8")), ("target", counts[0]), ("corpus", counts[1])):
        rows[name] = pa.array([packed(values[a:b]) for a, b in spans], pa.binary())
    return pa.table(rows)


def add_up(table: pa.Table) -> pa.Table:
    """Counts of one part over all blocks, in place of each block's own."""
    rows = unpacked(table["entries"], "<u8")
    found, which = np.unique(np.concatenate(rows), return_inverse=True)
    ends = np.cumsum([len(x) for x in rows])
    out = {"part": table["part"], "block": table["block"]}
    for name in ("target", "corpus"):
        total = np.bincount(which, np.concatenate(unpacked(table[name], "<u4")), len(found)).astype("<u8")[which]
        out[name] = pa.array([packed(x) for x in np.split(total, ends[:-1])], pa.binary())
    return pa.table(out)


def losses(counts: np.ndarray, follows: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nats for each word under the target and the background model, from its own frequency and that after the word before it.

    The target model is the smaller one.  Where it has seen little, it follows the
    background model, so its size alone costs a text nothing.
    """
    n = len(follows)
    seen, pair = np.zeros((2, n)), np.zeros((2, n))
    seen[:, follows], pair[:, follows] = counts[:, :n][:, np.flatnonzero(follows) - 1], counts[:, n:]
    # A word that the corpus has nowhere else counts as seen once.
    usual = np.maximum(counts[1, :n], 1) / np.maximum(totals[1], 1)
    share = PAIR_SHARE * seen[1] / (seen[1] + 5.0)
    background = share * pair[1] / np.maximum(seen[1], 1) + (1 - share) * usual
    alone = (counts[0, :n] + LEANING * usual) / (totals[0] + LEANING)
    target = (pair[0] + PAIR_LEANING * background * alone / usual) / (seen[0] + PAIR_LEANING)
    return -np.log(target), -np.log(background)


def measure(table: pa.Table, sums: pa.Table) -> pa.Table:
    """Losses and score of each text of a block, given the ``sums`` for its entries."""
    flat, good = flat_block(table)
    keys, text, follows = entries(flat)
    _, which = distinct_entries(keys)
    sums = sums.sort_by("part")
    known = np.stack([np.concatenate(unpacked(sums[c], "<u8")) for c in ("target", "corpus")]).astype(float)
    owner = np.append(text, text[follows])
    _, same, times = np.unique(mix(keys + mix(owner.astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
    n = np.bincount(text, minlength=flat.n)
    # The text's own words and pairs are taken out of both models.
    counts = known[:, which] - np.stack((times[same] * good[owner], times[same]))
    totals = known[:, :1] - np.stack((n[text] * good[text], n[text]))
    target, background = (np.bincount(text, x, minlength=flat.n) / np.maximum(n, 1) for x in losses(counts, follows, totals))
    return pa.table({
        "doc_id": table["doc_id"], "n_words": n, "target_loss": pa.array(target, mask=n == 0),
        "background_loss": pa.array(background, mask=n == 0), "score": background - target,
    })


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the mean losses under both models and ``score``, their difference.

    Higher scores are closer to the good labelled texts.  Texts without words
    (null and empty ones too) have no losses and score 0.  Repeated rows are
    scored one by one; each knows the others, but not itself.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK + 1
    parts = n_blocks // BLOCKS_A_PART + 1
    good = F.col("good").isNotNull().alias("good")
    marked = (
        docs.select("doc_id", "text").join(sent_whole(good_examples(labels)), "doc_id", "left")
        .select("doc_id", "text", good, F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block"))
    )
    counted = marked.groupBy("block").applyInArrow(lambda t: count_block(t, parts), "part long, block long, entries binary, target binary, corpus binary")
    sums = counted.groupBy("part").applyInArrow(add_up, "part long, block long, target binary, corpus binary")
    return marked.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        measure, "doc_id long, n_words long, target_loss double, background_loss double, score double"
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy difference of every document."""
    return score(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
