"""Token counts per section, from one encoding of each whole document."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorplan.llm.texthash import buffers
from sensorplan.llm.vocabulary import encoder, ranks

if TYPE_CHECKING:
    import tiktoken


@cache
def _encoder(lines: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file and the number of bytes of each of its tokens."""
    tokens = ranks(lines)
    sizes = np.zeros(max(tokens.values()) + 1, dtype=np.int64)
    sizes[list(tokens.values())] = list(map(len, tokens))
    return encoder(lines), sizes


def attributed(text: bytes, encoding: tiktoken.Encoding, sizes: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens of each line of a text, and how many tokens cross from one line into another.

    A line includes its line feed.  A token that crosses belongs to the line where it starts.
    """
    ends = np.cumsum(sizes[encoding.encode_to_numpy(text.decode(), disallowed_special=())])
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    section = np.searchsorted(breaks, starts, side="right")
    crossing = int((np.searchsorted(breaks, ends, side="left") > section).sum())
    sections = len(breaks) + (not text.endswith(b"\n")) if text else 0
    return np.bincount(section, minlength=sections), crossing


def token_counts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Count the tokens of every document and of each of its lines.

    Each text is encoded once, as a whole; the tokens' positions are matched with the lines'.
    ``rank_file`` is a vocabulary in rank format, read here and sent to the executors.
    Returns ``doc_id``, ``n_tokens``, ``n_crossing`` and ``line_tokens``, whose sum is
    ``n_tokens``.  Null and empty texts have no lines and no tokens, repeated rows are counted each,
    no rows give no rows, and other columns are ignored.
    """
    with open(rank_file, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoder(sent.value)
        for batch in batches:
            data, at = buffers(batch.column("text"))
            found = [attributed(data[a:b].tobytes(), encoding, sizes) for a, b in zip(at[:-1], at[1:], strict=True)]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array([int(lines.sum()) for lines, _ in found], pa.int64()),
                "n_crossing": pa.array([crossing for _, crossing in found], pa.int64()),
                "line_tokens": pa.array([lines for lines, _ in found], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long, n_crossing long, line_tokens array<long>")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document of ``documents``, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
