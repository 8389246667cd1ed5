"""Remove passages that repeat an earlier document, byte for byte.

A passage counts as repeated when ``length`` consecutive bytes also start somewhere in a
document with a smaller id.  Sorting every suffix of a corpus would move each byte many
times over, so only sampled suffixes are sorted: every window of ``length`` bytes is
represented by its smallest inner substring (its anchor), and neighbouring windows with
one anchor form a run.  Spark's external sort brings equal runs together, and the order of
the sampled runs decides all the windows inside them at once.  Runs that share an anchor
but differ, as at the edges of a passage, go through the same steps again with longer
anchors, until the anchor is the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.llm.storage import stored
from sensorplan.llm.texthash import BLOCK, buffers, mixed, powers, row_groups, running_sums

LENGTH = 50
ANCHORS = (18, 40, LENGTH)  # bytes; the last step compares whole windows
TEXT = ["doc", "text_key"]  # the hash of the whole text tells texts apart that share a document id, or have none
ANCHOR_BITS = 40  # runs move once with every round; two anchors that meet in these bits only cost another look at their runs

_RUN = "anchor long, run long, doc long, text_key long, place int, start int, windows int"
_FOUND = "doc long, text_key long, place int, start int, windows int, repeated boolean"


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def _runs_of(data: np.ndarray, at: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor, run hash, row, start within ``data`` and number of windows of every run."""
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums, inverse = running_sums(data), powers(len(data) + 1)[1]
    pieces = mixed((sums[anchor:] - sums[:-anchor]) * inverse[: len(data) - anchor + 1])
    least = _window_minima(pieces, length - anchor + 1)
    cut = np.zeros(n + 1, dtype=bool)
    cut[0] = cut[n] = True
    cut[1:n] = least[1:] != least[:-1]
    cut[at[(at > 0) & (at < n)]] = True
    last = at[1:] - length + 1  # windows from here on reach into the next row
    cut[last[(last > 0) & (last < n)]] = True
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    row = np.searchsorted(at, start, side="right") - 1
    whole = start < last[row]
    start, end, row = start[whole], end[whole], row[whole]
    if anchor == length:  # all windows of a run are one string, so runs of any length are equal
        return least[start], least[start], row, start, end - start
    run = mixed((sums[end + length - 1] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    return least[start], run, row, start, end - start


def _runs(length: int, anchor: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = buffers(batch.column("text"))
            docs, texts, places = (batch.column(c).to_numpy(zero_copy_only=False) for c in (*TEXT, "place"))
            parts = []
            for first, last in row_groups(at, BLOCK):
                low, high = int(at[first]), int(at[last])
                for begin in range(low, max(high - length + 1, low + 1), BLOCK):  # a long text comes in overlapping blocks
                    stop = min(begin + BLOCK + length - 1, high) if last - first == 1 else high
                    inner = np.clip(at[first : last + 1], begin, stop) - begin
                    key, run, row, start, windows = _runs_of(data[begin:stop], inner, length, anchor)
                    row = row + first
                    parts.append((key, run, docs[row], texts[row], places[row], begin + start - at[row], windows))
                    if stop == high:
                        break
            if parts:
                yield _known_repeats(*(np.concatenate(column) for column in zip(*parts, strict=True)))

    return work


def _known_repeats(key, run, doc, text, place, start, windows) -> pa.RecordBatch:
    """Mark runs that an earlier document of the same batch already has, by a negative number of windows.

    Marked runs get keys of their own and neighbours are joined, so copies do not pile up on one key.
    """
    order = np.argsort(run, kind="stable")
    fresh = np.ones(len(run), dtype=bool)
    fresh[1:] = run[order][1:] != run[order][:-1]
    known = np.zeros(len(run), dtype=bool)
    if len(run):
        known[order] = doc[order] > np.minimum.reduceat(doc[order], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    follows, same = np.zeros(len(run), dtype=bool), np.ones(len(run), dtype=bool)
    for column in (doc, text, place):
        same[1:] &= column[1:] == column[:-1]
    follows[1:] = known[1:] & known[:-1] & same[1:] & (start[1:] == start[:-1] + windows[:-1])
    begin = np.flatnonzero(~follows)
    windows = np.add.reduceat(windows, begin) if len(run) else windows
    key, run, doc, text, place, start, known = (column[begin] for column in (key, run, doc, text, place, start, known))
    own = mixed(mixed(doc.astype(np.uint64)) + text.astype(np.uint64) + mixed((place + start).astype(np.uint64)))
    columns = {
        "anchor": (np.where(known, own, key) >> np.uint64(64 - ANCHOR_BITS) << np.uint64(64 - ANCHOR_BITS)).view(np.int64),
        "run": np.where(known, own, run).view(np.int64),
        "doc": doc,
        "text_key": text,
        "place": place.astype(np.int32),
        "start": start.astype(np.int32),
        "windows": np.where(known, -windows, windows).astype(np.int32),
    }
    return pa.RecordBatch.from_pydict(columns)


def _found(doc, text, place, start, windows, repeated) -> pa.RecordBatch:
    columns = {"doc": doc, "text_key": text, "place": place, "start": start, "windows": np.abs(windows), "repeated": repeated}
    return pa.RecordBatch.from_pydict(columns)


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read runs in the order of anchor, run and document; keep one row between batches.

    A run of a later document than the first with that run is repeated.  The first ones are
    open (not repeated, but returned) if their anchor has other runs too.
    """
    held, held_open = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [column.to_numpy() for column in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        key, run, doc, text, place, start, windows = columns
        fresh = np.ones(len(key), dtype=bool)
        fresh[1:] = (run[1:] != run[:-1]) | (key[1:] != key[:-1])
        begin, group = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        shared = np.zeros(len(begin) + 1, dtype=bool)
        shared[1:-1] = key[begin][1:] == key[begin][:-1]
        open_groups = shared[1:] | shared[:-1]
        open_groups[0] |= held_open
        repeated = (doc > doc[begin][group]) | (windows < 0)
        out = repeated | open_groups[group]
        tail = int(begin[-1])
        out[tail + 1 :] = True  # the same run again: whether its anchor has others is not known yet
        out[tail] = False
        held, held_open = [column[tail : tail + 1] for column in columns], bool(open_groups[-1])
        yield _found(*(column[out] for column in (doc, text, place, start, windows, repeated)))
    if held is not None and (held_open or held[-1][0] < 0):
        yield _found(*held[2:], held[-1] < 0)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of open runs, taken from the texts that hold them."""
    for batch in batches:
        data, at = buffers(batch.column("text"))
        opened = batch.column("open")
        row = np.repeat(np.arange(len(at) - 1), opened.value_lengths().to_numpy(zero_copy_only=False))
        start, windows = (opened.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
        size = windows + LENGTH - 1
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        taken = data[np.repeat(at[row] + start - ends[:-1], size) + np.arange(ends[-1])]
        text = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(taken)])
        doc, key, place = (batch.column(c).to_numpy()[row] for c in (*TEXT, "place"))
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(key), pa.array((place + start).astype(np.int32)), text.cast(pa.binary())],
            names=[*TEXT, "place", "text"],
        )


def _compare(texts: DataFrame, anchor: int) -> DataFrame:
    runs = texts.select(*TEXT, "place", "text").mapInArrow(_runs(LENGTH, anchor), _RUN)
    dealt = runs.repartition("anchor").sortWithinPartitions("anchor", "run", "doc")
    return stored(dealt.mapInArrow(_resolve, _FOUND), "repeats")


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = buffers(batch.column("text"))
        found = batch.column("found").to_pylist()
        kept, spans = [], []
        for k, ranges in enumerate(found):
            text = data[at[k] : at[k + 1]]
            merged: list[list[int]] = []
            for start, windows in sorted((r["start"], r["windows"]) for r in ranges or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], start + windows + LENGTH - 1)
                else:
                    merged.append([start, start + windows + LENGTH - 1])
            edges = [0, *(edge for span in merged for edge in span), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append([{"start": a, "end": b} for a, b in merged])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(at)), pa.array(spans, kind), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` of the text in UTF-8, the
    ``removed`` spans (byte offsets, end exclusive, joined where they touch) and the ``kept``
    bytes, which are binary because a span can end inside a character.  Strings are judged
    on the input, not on what is left, and never cross documents.

    A null text is empty.  Rows that share an id never remove each other's text.  A row
    without an id counts as later than all others.  An empty table gives an empty result.
    """
    # Every run carries its text's key through the shuffles, so there is one only where ids alone do not tell texts apart.
    told_apart = docs.agg(F.count_distinct("doc_id") == F.count(F.lit(1))).first()[0]
    marked = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"),
        (F.lit(0).cast("long") if told_apart else F.xxhash64("text")).alias("text_key"),
        F.lit(0).alias("place"),
        "text",
    )
    spans = F.collect_set(F.struct("start", "windows"))  # a set, since equal rows without an id report the same spans
    texts, repeats = marked, None
    for anchor in ANCHORS:
        found = _compare(texts, anchor)
        repeated = found.where("repeated").select(*TEXT, (F.col("place") + F.col("start")).alias("start"), "windows")
        repeats = repeated if repeats is None else repeats.union(repeated)
        if anchor < LENGTH:
            opened = found.where("not repeated").groupBy(*TEXT, "place").agg(spans.alias("open"))
            texts = stored(
                texts.select(*TEXT, "place", "text")
                .join(opened, [*TEXT, "place"])
                .mapInArrow(_cut_out, "doc long, text_key long, place int, text binary"),
                "edges",
            )
    removed = repeats.groupBy(*TEXT).agg(spans.alias("found"))
    return marked.join(removed, TEXT, "left").select("doc_id", "text", "found").mapInArrow(
        _strip, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document of ``documents`` without repeated passages, as sizes and a digest."""
    stripped = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return stripped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
