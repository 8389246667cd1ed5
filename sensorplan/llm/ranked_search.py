"""Ranked lexical search by the Best Position Algorithm, over documents in shards.

Each task takes its documents shard by shard.  Within a shard, every term has an impact list: its
documents by falling share in the score.  A query reads the lists of its terms side by side from the
top, and looks up each document it meets directly in the other lists.  Positions seen either way count,
and below the first position not yet seen in each list no unmet document can score more than the sum of
the impacts there.  Reading stops when that sum is strictly below the last place of the ranking, which
carries over from shard to shard.  Only the rankings of the tasks are merged in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorplan.llm.storage import stored
from sensorplan.llm.texthash import buffers, row_groups, word_hashes

BLOCK_TERMS = 1_000_000  # distinct terms of the queries answered in one pass; more queries take more passes
GROUP_BYTES = 1 << 24  # text bytes hashed at a time
FIRST_READ = 64  # positions read from each list at first; each further read takes twice as many

#: Bytes of terms, with A-Z lower-cased; all others become spaces.  Every byte of a non-ASCII character belongs to a term.
_TERM = np.full(256, 0x20, dtype=np.uint8)
for _bytes in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    _TERM[_bytes] = _bytes
_TERM[0x41:0x5B] = range(0x61, 0x7B)


def terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The hashed terms of a text column, in groups of rows: first row, hashes, and where each row's begin and end."""
    data, at = buffers(column)
    for first, last in row_groups(at, GROUP_BYTES):
        edges = at[first : last + 1]
        hashes, starts = word_hashes(_TERM[data[edges[0] : edges[-1]]], edges - edges[0])
        yield first, hashes, starts


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values, kind))


def query_terms(queries: DataFrame) -> DataFrame:
    """Each query's distinct terms as hashes, with how often it repeats them."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, starts in terms(batch.column("text")):
                found = [np.unique(hashes[a:b].view(np.int64), return_counts=True) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                sizes = [len(values) for values, _ in found]
                columns = [np.concatenate(part) for part in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").slice(first, len(found)), _lists(columns[0], sizes, pa.int64()), _lists(columns[1], sizes, pa.int64())],
                    ["item_id", "terms", "repeats"],
                )

    kind = queries.schema["item_id"].dataType.simpleString()
    return queries.select("item_id", "text").mapInArrow(parse, f"item_id {kind}, terms array<long>, repeats array<long>")


def occurrences(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """For each document its number of terms, and how often each of the ``wanted`` ones occurs, by place in that sorted array."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        for batch in batches:
            for first, hashes, starts in terms(batch.column("text")):
                rows = len(starts) - 1
                place = np.minimum(np.searchsorted(wanted, hashes.view(np.int64)), len(wanted) - 1)
                hit = np.flatnonzero(wanted[place] == hashes.view(np.int64)) if len(wanted) else np.zeros(0, np.int64)
                row = np.searchsorted(starts, hit, side="right") - 1
                pairs, times = np.unique(row * len(wanted) + place[hit], return_counts=True)
                sizes = np.bincount(pairs // max(len(wanted), 1), minlength=rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, rows),
                        pa.array(np.diff(starts), pa.int64()),
                        _lists(pairs % max(len(wanted), 1), sizes, pa.int32()),
                        _lists(times, sizes, pa.int32()),
                    ],
                    ["doc_id", "length", "places", "times"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, length long, places array<int>, times array<int>")


class Shard:
    """The impact lists of some documents: per term by falling impact, and by document for direct access."""

    def __init__(self, row: np.ndarray, term: np.ndarray, impact: np.ndarray, n_terms: int) -> None:
        held = np.lexsort((row, term))
        self.row, self.impact, term = row[held], impact[held], term[held]
        self.starts = np.searchsorted(term, np.arange(n_terms + 1))
        self.ranked = np.lexsort((-self.impact, term))  # list positions, best first, to places in row order
        self.position = np.empty(len(held), dtype=np.int64)
        self.position[self.ranked] = np.arange(len(held))

    def best(self, wanted: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that can be among the ``k`` best with a score of ``least`` or more, and their scores.

        All documents that tie with the last place are included.
        """
        begin, end = self.starts[wanted], self.starts[wanted + 1]
        begin, end, repeats = begin[begin < end], end[begin < end], repeats[begin < end]
        seen = [np.zeros(b - a, dtype=bool) for a, b in zip(begin, end, strict=True)]
        front = np.zeros(len(begin), dtype=np.int64)  # the first position of each list not seen yet
        rows, scores, depth, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, FIRST_READ
        while len(begin):
            read = [self.row[self.ranked[a + depth : min(a + depth + step, b)]] for a, b in zip(begin, end, strict=True)]
            depth, step = depth + step, 2 * step
            new = np.setdiff1d(np.concatenate(read), rows)
            score = np.zeros(len(new), dtype=np.int64)
            limit = 0
            for k_list, (a, b, times) in enumerate(zip(begin, end, repeats, strict=True)):
                place = np.minimum(a + np.searchsorted(self.row[a:b], new), b - 1)
                found = self.row[place] == new
                score[found] += times * self.impact[place[found]]
                seen[k_list][self.position[place[found]] - a] = True
                rest = seen[k_list][front[k_list] :]
                front[k_list] += len(rest) if rest.all() else int(np.argmin(rest))
                if a + front[k_list] < b:
                    limit += int(times * self.impact[self.ranked[a + front[k_list]]])
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, score])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            if limit < least or (front == end - begin).all():
                break
        good = scores >= max(least, 1)
        return rows[good], scores[good]


def rankings(counted: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for every query, from the table that ``occurrences`` returns.

    A query lists the places of its terms and their repeats.  The result has ``query``, ``doc_id`` and ``score``.
    """
    sent = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = sent.value
        ranked: list[list[tuple[int, bool, object]]] = [[] for _ in queries]
        for batch in batches:
            ids, length = batch.column("doc_id"), batch.column("length").to_numpy()
            sizes = np.diff(batch.column("places").offsets.to_numpy())
            term, times = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("places", "times"))
            row = np.repeat(np.arange(len(ids)), sizes)
            norm = 100 - 25 + (25 * length * n_docs) // max(n_terms, 1)
            impact = weights[term] * ((1_000_000_000 * times) // (1000 * times + 12 * norm[row]))
            some = impact > 0
            shard = Shard(row[some], term[some], impact[some], len(weights))
            by_id = np.empty(len(ids), dtype=np.int64)
            by_id[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
            for best, (wanted, repeats) in zip(ranked, queries, strict=True):
                rows, scores = shard.best(wanted, repeats, k, -best[-1][0] if len(best) == k else 0)
                for at in np.lexsort((by_id[rows], -scores))[:k]:
                    value = ids[int(rows[at])].as_py()
                    best.append((-int(scores[at]), value is None, value))
                best.sort(key=lambda entry: entry[:2] if entry[1] else entry)
                del best[k:]
            kind = ids.type
        found = [(q, value, -score) for q, best in enumerate(ranked) for score, _, value in best]
        if found:
            columns = zip(("query", "doc_id", "score"), zip(*found, strict=True), (pa.int32(), kind, pa.int64()), strict=True)
            yield pa.RecordBatch.from_pydict({name: pa.array(values, of) for name, values, of in columns})

    return counted.mapInArrow(search, f"query int, doc_id {counted.schema['doc_id'].dataType.simpleString()}, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-scoring documents for every query, by a BM25-like score in whole numbers.

    ``docs`` has ``doc_id`` (a whole number or a string) and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.
    Terms are runs of letters A-Z, digits and non-ASCII characters; case matters only outside A-Z.

    Equal scores rank by ``doc_id``, null last.  Rows of ``docs`` that share an id are documents of their
    own; repeated rows of ``queries`` count once.  Queries without terms, or whose terms no document has,
    have no rows, and null or empty texts are never found.  Queries are answered in blocks whose terms
    fit into every task.
    """
    parsed = stored(query_terms(queries.select("item_id", "text").distinct()).where(F.size("terms") > 0), "queries")
    total = parsed.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // BLOCK_TERMS)
    block = F.pmod(F.xxhash64("item_id", "terms"), F.lit(max(blocks, 1)))
    parts = [_ranked_block(docs, parsed.where(block == part), k) for part in range(max(blocks, 1))]
    return reduce(DataFrame.unionByName, parts)


def _ranked_block(docs: DataFrame, parsed: DataFrame, k: int) -> DataFrame:
    """Answer queries whose terms all fit into a task."""
    rows = parsed.orderBy("item_id", "terms").collect()
    wanted = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.array(row.terms, np.int64) for row in rows)]))
    counted = stored(occurrences(docs, wanted), "occurrences")
    n_docs, n_terms = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(wanted))
    for row in counted.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        holders[row.place] = row["count"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)
    places = [(np.searchsorted(wanted, np.array(row.terms, np.int64)), np.array(row.repeats, np.int64)) for row in rows]
    found = rankings(counted.where(F.size("places") > 0), places, weights, n_docs, n_terms, k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = parsed.sparkSession.createDataFrame([(q, row.item_id) for q, row in enumerate(rows)], f"query int, item_id {parsed.schema['item_id'].dataType.simpleString()}")
    return best.join(names, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents of ``documents`` that come closest to each ``benchmark`` item by its words."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_search(docs, items)
