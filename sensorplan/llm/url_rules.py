"""Judge URLs by allow and block rules held in Bloom filter cascades."""

from __future__ import annotations

from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorplan.llm.storage import stored
from sensorplan.llm.texthash import mixed

RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


class Level(NamedTuple):
    """One Bloom filter of a cascade."""

    bits: np.ndarray  # 64 to a number
    hashes: int
    size: int


class Cascade:
    """Exact membership for all keys of a known universe, in a few bits for each listed key.

    The first level is a Bloom filter of the listed keys, the second one of the other keys that
    pass the first by mistake, the third one of the listed keys that pass the second, and so on
    until no mistake is left.  A key is listed if an odd number of levels in a row hold it.

    Keys are 64-bit hashes in a column ``key``.  They stay in tables, and the executors set the bits;
    only finished filters reach the driver.  With ``n`` listed keys among ``m``, these take about
    ``1.5 * n * (log2(m / n) + 3)`` bits.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        """``universe`` holds every key that will be asked for, listed or not."""
        self.context = universe.sparkSession.sparkContext
        listed = stored(listed.select("key").distinct(), "listed_keys")
        others = stored(universe.select("key").distinct().join(listed, "key", "left_anti"), "other_keys")
        count = listed.count()
        share = min(0.5, count / max(others.count(), 1))
        self.levels, wrong = self.context.broadcast([]), listed
        while count:
            level = _filled(wrong, count, share, len(self.levels.value))
            self.levels, share = self.context.broadcast([*self.levels.value, level]), 0.5
            depth = len(self.levels.value)
            wrong = stored((others if depth % 2 else listed).where(self._depth(F.array("key"))[0] == depth), "mistaken_keys")
            count = wrong.count()

    def _depth(self, keys: Column) -> Column:
        """For an array of keys, how many levels in a row hold each."""
        levels = self.levels

        def depths(lists: pa.Array) -> pa.Array:
            sizes = pa.compute.list_value_length(lists).fill_null(0).to_numpy()
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            return pa.ListArray.from_arrays(ends, pa.array(_depths(levels.value, lists.flatten().to_numpy()), pa.int32()))

        return F.arrow_udf(depths, "array<int>")(keys)

    def has(self, keys: Column) -> Column:
        """For an array of keys of the universe, whether each is listed."""
        return F.transform(self._depth(keys), lambda depth: depth % 2 == 1)


def _filled(keys: DataFrame, count: int, share: float, level: int) -> Level:
    """A Bloom filter of ``count`` keys that lets ``share`` of all other keys pass."""
    hashes = max(1, ceil(-log(share) / log(2)))
    size = max(64, ceil(count * hashes / log(2)))

    def blocks(batches):
        for batch in batches:
            if batch.num_rows:
                places = np.unique(np.concatenate(list(_places(batch.column("key").to_numpy(), level, hashes, size))))
                block, first = np.unique(places >> 6, return_index=True)
                bits = np.bitwise_or.reduceat(np.uint64(1) << (places & 63).astype(np.uint64), first)
                yield pa.RecordBatch.from_pydict({"block": block, "bits": bits.view(np.int64)})

    found = keys.mapInArrow(blocks, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros((size >> 6) + 1, np.int64)
    bits[found["block"].to_numpy()] = found["bits"].to_numpy()
    return Level(bits.view(np.uint64), hashes, size)


def _places(keys: np.ndarray, level: int, hashes: int, size: int):
    """Bit positions of keys; every level has hash functions of its own, so no mistake repeats."""
    first = mixed(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))
    second = mixed(first) | np.uint64(1)
    for k in range(hashes):
        yield ((first + np.uint64(k) * second) % np.uint64(size)).astype(np.int64)


def _depths(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """How many levels in a row hold each key."""
    depth, left = np.zeros(len(keys), np.int32), np.arange(len(keys))
    for n, (bits, hashes, size) in enumerate(levels):
        held = np.ones(len(left), bool)
        for places in _places(keys[left], n, hashes, size):
            held &= (bits[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) == 1
        left = left[held]
        depth[left] += 1
    return depth


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judged_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and the ``verdict`` to rows with a ``url``.

    ``rules`` has a ``rule``, a host and the start of a path, and its ``verdict``, ``allow`` or
    ``block``.  A rule fits the host and its subdomains.  For each shape of rule (labels in the host,
    characters in the path) a URL has one key, and the cascades say whether that key is a rule, so no
    table of rules is joined.  Only the distinct shapes are read by the driver.

    URLs that no rule fits, null and malformed ones included, are allowed.  A rule listed with both
    verdicts blocks, and null rules count for nothing.  Repeated rows are judged each, no rows
    give no rows, and own columns with the names of added ones are replaced.
    """
    name = F.substring_index("rule", "/", 1)
    shape = (F.size(F.split(name, r"\.", -1)).alias("labels"), (F.length("rule") - F.length(name)).alias("characters"))
    rules = rules.where("rule is not null")
    shapes = sorted(tuple(row) for row in rules.select(*shape).distinct().collect())

    host, path = (F.coalesce(part, F.lit("")) for part in url_parts(F.col("url")))
    parts = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    labels = F.size(F.split("host", r"\.", -1))
    keys = [
        F.when((labels >= n) & (F.length("path") >= m), F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)))
        for n, m in shapes
    ]
    keyed = parts.withColumn("keys", F.array_compact(F.array(*keys)).cast("array<string>"))
    universe = stored(keyed.select(F.explode("keys").alias("key")).select(F.xxhash64("key").alias("key")).distinct(), "url_keys")

    def fitting(verdict: str) -> Column:
        cascade = Cascade(rules.where(F.col("verdict") == verdict).select(F.xxhash64("rule").alias("key")), universe)
        fit = lambda key: F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit(verdict).alias("verdict"))
        return F.zip_with("keys", cascade.has(F.transform("keys", lambda key: F.xxhash64(key))), lambda key, held: F.when(held, fit(key)))

    judged = keyed.withColumn("best", F.array_max(F.concat(fitting("allow"), fitting("block"))))
    own = [F.col(f"row.`{name}`") for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    return judged.select(*own, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of ``RULES`` on the URL of every page of ``pages``."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judged_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).drop("url")
