"""Token counts per line against a plain encoding of each whole text."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from sensorplan.llm import token_counts
from sensorplan.llm.vocabulary import encoder


def plain_counts(text: str | None, encode) -> tuple[int, int, list[int]]:
    """Decode token by token, and give each token to the line in which its first byte lies."""
    data = (text or "").encode()
    lines = [0] * (data.count(b"\n") + (not data.endswith(b"\n"))) if data else []
    at = crossing = 0
    tokens = encode.encode_ordinary(text or "")
    for token in tokens:
        size = len(encode.decode_single_token_bytes(token))
        lines[data.count(b"\n", 0, at)] += 1
        crossing += b"\n" in data[at : at + size - 1]
        at += size
    return len(tokens), crossing, lines


def test_counts_match_a_plain_encoding(spark):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(6)
    pieces = ["word", " ", "\n", "\n\n", "\n \n", "é", "🙂", "1234", "...", "\r\n", "<|endoftext|>", "\t"]
    texts = [None, "", "\n", "a", *("".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(300))]
    texts += [texts[9], "many words \n" * 50_000]
    rows = spark.createDataFrame([(k, text, 1, "x") for k, text in enumerate(texts)], "doc_id long, text string, n_tokens int, line_tokens string")
    with open(rank_file, "rb") as file:
        encode = encoder(file.read())
    found = {row.doc_id: tuple(row)[1:] for row in token_counts.token_counts(rows, rank_file).collect()}
    assert {k: found[k] for k in range(len(texts) - 1)} == {k: plain_counts(text, encode) for k, text in enumerate(texts[:-1])}
    assert sum(found[len(texts) - 1][2]) == found[len(texts) - 1][0] == len(encode.encode_ordinary(texts[-1]))
    assert token_counts.token_counts(rows.where(F.lit(False)), rank_file).count() == 0
