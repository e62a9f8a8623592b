"""Helpers shared by the operators: written intermediate tables, inputs and row filters."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from llm.flat_text import hand_back
from llm.token_ids import free_encoders
from menuflow.session import sent_whole, settle


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table of one data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer definition; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def keep_rows(docs: DataFrame, decide: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """Rows of ``docs``, with all their columns, for which ``decide`` gives true; it gets ``doc_id`` and ``text``.

    Workers outlive the stages of a pipeline, so what an earlier one kept for tokenizing is freed first.
    """
    at = [docs.columns.index("doc_id"), docs.columns.index("text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(decide(batch.select(at))))
        hand_back()

    return docs.mapInArrow(run, docs.schema)
