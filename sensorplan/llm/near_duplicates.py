"""Near-duplicate documents by circulant MinHash, with every link confirmed on full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.llm.components import connected_components
from sensorplan.llm.storage import stored
from sensorplan.llm.texthash import buffers, mixed, row_groups, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75  # per cent of the union
UNIVERSE = 1 << 22  # slots that both permutations shuffle
BAND_ROWS, BANDS = 6, 70  # a pair at 75 % misses every band with probability 1.1e-6
COORDINATES = 840  # the bands use the first half; whole signatures are compared on all
COORDINATE_BITS = 3  # kept of every coordinate for that comparison
PLANE = 14  # 64-bit words that hold one bit of every coordinate
MOST_UNLIKE = 244  # coordinates that differ: a pair at 75 % has more with probability 4.7e-7


_tables: dict[str, np.ndarray] = {}


def _circulant(width: int) -> np.ndarray:
    """Row ``s`` holds the second permutation's values at slots ``s, s+1, ...``: all shifts at once."""
    if "shifted" not in _tables:
        second = np.random.default_rng(2).permutation(UNIVERSE).astype(np.uint32)
        _tables["shifted"] = np.concatenate([second, second[:width]])
    return np.lib.stride_tricks.sliding_window_view(_tables["shifted"], width)


def signature(shingles: np.ndarray, width: int = COORDINATES) -> np.ndarray:
    """All MinHash coordinates of a set: coordinate ``k`` uses the second permutation shifted by ``k``.

    The first permutation is the bijective mix of the shingle hash, cut to the universe's slots.
    """
    slots = (mixed(shingles) & np.uint64(UNIVERSE - 1)).astype(np.int64)
    rows = _circulant(width)
    least = np.full(width, UNIVERSE, dtype=np.uint32)
    for k in range(0, len(slots), 512):
        np.minimum(least, rows[slots[k : k + 512]].min(axis=0), out=least)
    return least


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    bands = signatures[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys.view(np.int64)


def _planes(signatures: np.ndarray) -> np.ndarray:
    """The lowest bits of every coordinate, packed: first all lowest bits, then all second ones, and so on."""
    packed = np.zeros((len(signatures), COORDINATE_BITS, PLANE * 8), dtype=np.uint8)
    for k in range(COORDINATE_BITS):
        bits = np.packbits((signatures >> np.uint32(k)).astype(np.uint8) & 1, axis=1)
        packed[:, k, : bits.shape[1]] = bits
    return packed.reshape(len(signatures), COORDINATE_BITS * PLANE * 8).view(np.int64)


def _unlike(a: str, b: str) -> Column:
    """How many coordinates of two packed signatures differ."""
    differ = lambda k: " | ".join(f"({a}[{at}] ^ {b}[{at}])" for at in range(k, COORDINATE_BITS * PLANE, PLANE))
    return reduce(Column.__add__, (F.expr(f"bit_count({differ(k)})") for k in range(PLANE)))


def _lists(rows: np.ndarray, filled: np.ndarray) -> pa.Array:
    """A list column with the next row of ``rows`` where ``filled``, else an empty list."""
    ends = np.concatenate([[0], np.cumsum(filled * rows.shape[1])])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()))


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    data, at = buffers(batch.column("text"))
    for first, last in row_groups(at, 1 << 20):
        words, begin = word_hashes(data, at[first : last + 1])
        for k in range(last - first):
            yield np.unique(shingle_hashes(words[begin[k] : begin[k + 1]], SHINGLE_WORDS))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for shingles in _sets(batch):
            sizes.append(len(shingles))
            keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            if len(shingles):
                signatures.append(signature(shingles))
        rows = np.array(signatures, dtype=np.uint32).reshape(-1, COORDINATES)
        filled = np.array([key is not None for key in keys], dtype=np.int64)
        columns = {
            "doc_id": batch.column("doc_id"),
            "node": batch.column("node"),
            "n_shingles": pa.array(sizes, pa.int64()),
            "set_key": pa.array(keys, pa.binary()),
            "bands": _lists(_band_keys(rows), filled),
            "planes": _lists(_planes(rows), filled),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_sets(batch))
        at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]) if sets else np.zeros(1)
        values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("node"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values))],
            names=["node", "shingles"],
        )


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The exact Jaccard distance ``away`` of pairs of nodes ``a`` and ``b``, and whether they are ``similar``."""
    both = F.size(F.array_union("set_a", "set_b"))
    shared = F.size("set_a") + F.size("set_b") - both
    return stored(
        pairs.distinct()
        .join(sets.toDF("b", "set_b"), "b")
        .join(sets.toDF("a", "set_a"), "a")
        .select("a", "b", (1 - shared / both).alias("away"), (100 * shared >= MIN_SIMILARITY * both).alias("similar")),
        "compared",
    )


def _node() -> Column:
    """A document's number in the link graph: its id, or a negative number drawn from its text."""
    return F.coalesce("doc_id", -1 - F.pmod(F.xxhash64("text"), F.lit(1 << 62)))


def _links(members: DataFrame, signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between similar nodes that meet in a bucket, enough to connect all that belong together.

    Each node is first compared with its lead, the hub that it meets most often, which joins
    almost every group of copies with one comparison a node.  Where a bucket still holds
    several components, nodes of different ones are compared, each pair once, unless their
    sizes or whole signatures rule a link out.
    """
    votes = members.where("hub != node").groupBy("node", "hub").count()
    leads = votes.groupBy("node").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("b"))
    first = _compared(leads.select(F.col("node").alias("a"), "b"), sets).where("similar")
    placed = members.join(connected_components(first), "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    left = stored(placed.join(several.select("bucket"), "bucket", "left_semi").join(signatures, "node"), "mixed")
    right = left.select("bucket", *(F.col(c).alias(f"{c}_b") for c in left.columns if c != "bucket"))
    across = (
        left.join(right, "bucket")
        .where("component < component_b")
        .where(100 * F.least("n", "n_b") >= MIN_SIMILARITY * F.greatest("n", "n_b"))
        .where(_unlike("planes", "planes_b") <= MOST_UNLIKE)
        .where(F.array_min(F.array_intersect("bands", "bands_b")) == F.col("bucket"))
        .select(F.col("node").alias("a"), F.col("node_b").alias("b"))
    )
    return first.union(_compared(across, sets).where("similar"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by 75 % of their union or more.

    Returns one row per row of ``docs`` with ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (the document that stands for its group:
    the one with that id).

    Documents with equal sets collapse first.  The rest meet in buckets, one per band of
    the circulant MinHash signature, and links are confirmed on the full sets.

    Letters A-Z are lower-cased.  A text of fewer than five words is one shingle; an empty or
    null text has none and stays alone.  Rows that share an id are one document.  A row
    without an id takes part; its group's ``component_id`` comes from the others, or is null,
    in which case one text of the group is kept.  An empty table gives an empty result.
    """
    return _grouped(docs).drop("node")


def _grouped(docs: DataFrame) -> DataFrame:
    """The result of :func:`near_duplicates` with the ``node`` of every row."""
    texts = docs.select(_node().alias("node"), "doc_id", "text")
    sketches = stored(
        texts.mapInArrow(_sketch, "doc_id long, node long, n_shingles long, set_key binary, bands array<long>, planes array<long>"),
        "sketches",
    )
    sets = sketches.where("set_key is not null")
    classes = sets.groupBy("set_key").agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"))
    signatures = sets.groupBy("set_key").agg(
        F.min("node").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "planes"))
    ).select("node", F.col("n_shingles").alias("n"), "bands", "planes")
    buckets = signatures.select(F.explode("bands").alias("bucket"), "node")
    hubs = buckets.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = stored(buckets.join(hubs.drop("size"), "bucket"), "members")

    # The documents that meet another one grow with the corpus, so they are never broadcast.
    nodes = members.select("node").distinct().hint("merge")
    sets = stored(
        texts.select("node", "text").join(nodes, "node", "left_semi").mapInArrow(_shingle_sets, "node long, shingles array<long>"),
        "shingles",
    )
    components = connected_components(_links(members, signatures, sets))

    linked = components.join(classes, "node")
    least = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = classes.join(components.join(least, "component"), "node", "left")
    named = placed.select(
        "set_key",
        F.coalesce("component_id", "first_id").alias("component_id"),
        F.coalesce("component_id", "first_id", "component", "node").alias("kept_node"),
    )
    grouped = sketches.select("node", "doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    alone = F.col("set_key").isNull()
    return grouped.select(
        "node",
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (F.col("node") == F.col("kept_node"))).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group, and every document without words.

    Fully repeated rows count as copies.  Columns are those of ``docs``, whatever their names.
    """
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    kept = _grouped(docs.where(~wordless)).where("kept").select("node").distinct()
    marked = docs.where(~wordless).select(F.struct("*").alias("docs"), _node().alias("node"), F.md5("text").alias("text_key"))
    single = marked.join(kept, "node", "left_semi").dropDuplicates(["node", "text_key"])
    return single.select("docs.*").union(docs.where(wordless))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
