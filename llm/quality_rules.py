"""Rule-based quality filter that stops at the first rule a text breaks.

Each rule is timed and its rejections counted on a bounded sample of rows;
rules then run in the order of rejections per second, each only on the texts
that the earlier ones left.  The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.flat_text import SPACE, FlatText, blocks, mix, shingles
from llm.stages import documents, keep_rows
from llm.token_ids import free_encoders

SAMPLE_ROWS = 2000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _lookup(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(characters, np.uint8)] = True
    return table


_SYMBOL = _lookup(b"#*$%&|<>")
_UPPER = _lookup(bytes(range(ord("A"), ord("Z") + 1)))
_LETTER = _lookup(bytes(range(ord("A"), ord("Z") + 1)) + bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)))
_SHOUT = _lookup(b"!?")
_CONTINUED = _lookup(bytes(range(0x80, 0xC0)))


class Measured(FlatText):
    """Texts with the counts that the base figures and the rules share."""

    def __init__(self, texts: list[bytes]):
        super().__init__(texts)
        self.texts = texts
        self.word_start, self.word_end = self.words()
        self.word_text = self.text_of(self.word_start)
        self.n_words = np.bincount(self.word_text, minlength=self.n)

    def count(self, table: np.ndarray) -> np.ndarray:
        return self.per_text(table[self.data])

    def repeated_words(self) -> np.ndarray:
        """Words inside 5-word windows that their text holds more than once."""
        window, first = shingles(self.span_hash(self.word_start, self.word_end), self.word_text)
        _, which, times = np.unique(mix(window + self.word_text[first].astype(np.uint64)), return_inverse=True, return_counts=True)
        covered = np.zeros(len(self.word_start) + 1, np.int64)
        twice = first[times[which] > 1]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + 5, -1)
        return np.bincount(self.word_text[np.cumsum(covered)[:-1] > 0], minlength=self.n)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Lines with a word in each text, and how many of them equal an earlier one."""
        end = np.flatnonzero(self.data == 0x0A)
        start = np.concatenate(([0], end[:-1] + 1))
        worded = np.searchsorted(self.word_start, end) > np.searchsorted(self.word_start, start)
        start, end = start[worded], end[worded]
        text = self.text_of(start)
        keys = mix(self.span_hash(start, end) + text.astype(np.uint64))
        _, first = np.unique(keys, return_index=True)
        total = np.bincount(text, minlength=self.n)
        return total, total - np.bincount(text[first], minlength=self.n)


@dataclass(frozen=True)
class Rule:
    """``broken`` tells for each text whether it breaks the rule."""

    name: str
    broken: Callable[[Measured], np.ndarray]


def _mean_word_length(m: Measured) -> np.ndarray:
    letters = m.count(~SPACE & ~_CONTINUED)
    return (letters < 2 * m.n_words) | (letters > 20 * m.n_words)


def _repeated_lines(m: Measured) -> np.ndarray:
    total, again = m.lines()
    return (total >= 4) & (2 * again > total)


def _few_distinct_words(m: Measured) -> np.ndarray:
    keys = mix(m.span_hash(m.word_start, m.word_end) + m.word_text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    distinct = np.bincount(m.word_text[first], minlength=m.n)
    # Long texts repeat their words; the square root grows with them.
    return (m.n_words >= 50) & (distinct < 2 * np.sqrt(m.n_words))


RULES = (
    Rule("symbols", lambda m: 10 * m.count(_SYMBOL) > 3 * m.n_words),
    Rule("shouting marks", lambda m: 2 * m.count(_SHOUT) > m.n_words),
    Rule("capitals", lambda m: 2 * m.count(_UPPER) > m.count(_LETTER)),
    Rule("few letters", lambda m: 4 * m.count(_LETTER) < m.count(~SPACE)),
    Rule("word length", _mean_word_length),
    Rule("repeated lines", _repeated_lines),
    Rule("few distinct words", _few_distinct_words),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[int]:
    """Positions of ``rules`` by rejections per second on about ``sample_rows`` texts, drawn from the whole table."""

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in batches:
            for _, texts in blocks(batch.column(0)):
                measured = Measured(texts)
                measured.span_hash(measured.start, measured.end)  # shared by several rules, so timed for none
                found = []
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    broken = int(rule.broken(measured).sum())
                    found.append((k, time.perf_counter() - began, broken))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["rule", "seconds", "broken"])

    seen = (
        docs.select("text").sample(min(1.0, sample_rows / max(1, docs.count())), seed=1).mapInArrow(trial, "rule long, seconds double, broken long")
        .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("broken").alias("broken")).collect()
    )
    value = {r.rule: r.broken / max(r.seconds, 1e-9) for r in seen}
    return sorted(range(len(rules)), key=lambda k: (-value.get(k, 0.0), k))


FIGURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, broken_rule string"


def verdicts(texts: list[bytes], rules: tuple[Rule, ...], order: list[int]) -> tuple[np.ndarray, ...]:
    """The figures of ``texts``, their verdicts, and the position of the rule that each breaks (or -1)."""
    m = Measured(texts)
    repeated = m.repeated_words()
    failed = (m.n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * m.n_words)
    reason = np.full(m.n, -1)
    rest, at, alive = m, np.arange(m.n), ~failed
    for k in order:
        if 2 * alive.sum() < rest.n:  # lay out the remaining texts alone
            at = at[alive]
            rest, alive = Measured([texts[i] for i in at]), np.ones(len(at), bool)
        if rest.n:
            broken = rules[k].broken(rest) & alive
            reason[at[broken]] = k
            alive &= ~broken
    return m.n_words, m.count(~SPACE & ~_CONTINUED), m.count(_SYMBOL), m.lines()[1], repeated, failed, ~failed & (reason < 0), reason


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Figures and verdict for every row of ``docs`` (needs ``doc_id`` and ``text``).

    A null or empty text has no words and fails the base test, as do texts of
    fewer than 10 words or with over a fifth of their words in repeated 5-word
    windows.  ``broken_rule`` names the first rule met that rejects the text.
    """
    order = order_rules(docs, rules)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                *figures, reason = verdicts(texts, rules, order)
                names = [None if k < 0 else rules[k].name for k in reason]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *map(pa.array, figures), pa.array(names, pa.string())],
                    names=["doc_id", *(x.split()[0] for x in FIGURES.split(", "))],
                )

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {FIGURES}")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, in one pass over the texts."""
    order = order_rules(docs, rules)
    return keep_rows(docs, lambda batch: np.concatenate([verdicts(texts, rules, order)[6] for _, texts in blocks(batch.column(1))]))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge(documents(spark, folder))
