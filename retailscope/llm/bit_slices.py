"""Exact search for the highest inner products, with a bit-sliced index.

Each task holds its vectors in blocks and cuts the leading bits of every
component into slices: one bitmap for each component and bit, with a bit for
each vector. A query adds the slices up, each as often as its own component
says, with bitwise adders that work on 64 vectors at a time. The sums come out
as slices too. From the most significant one downward they tell which vectors
can be among the best; only these are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.llm.text import kept_table
from retailscope.sources.storage import new_run_dir, write_table

#: Leading bits of a component that are sliced. More make the sums closer and the additions longer; results are exact with any.
SLICE_BITS = 7

#: Components of a block's vectors, about: 65,536 vectors of 64 components, whose bitmaps fit the processor's cache.
BLOCK_COMPONENTS = 1 << 22

#: Queries that are sent to the tasks at once, about; each set of them reads the vectors anew.
QUERIES_AT_ONCE = 4096

#: Components are held within this limit, so that scores of vectors with up to 8,192 of them fit a long.
LIMIT = 1 << 25


def quantised(vector: Column | str, scale: int) -> Column:
    """The components times ``scale``, rounded down to whole numbers within ``LIMIT``; null if the vector is null or has a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale))).cast("int"))
    return F.when(finite, whole)


def padded(vectors: pa.ListArray, width: int) -> np.ndarray:
    """A row of ``width`` components for each vector, zeros after its last one."""
    vectors = pa.compute.list_slice(vectors, 0, width)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten()
    return out


def added(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Slices of the sums of many numbers. ``columns[k]`` holds bitmaps that each count ``2**k`` where they have a bit."""
    out = []
    columns = [list(column) for column in columns]
    for k, column in enumerate(columns):  # grows while there are carries
        while len(column) > 1:
            a, b = column.pop(), column.pop()
            either, carry = a ^ b, a & b
            if column:
                c = column.pop(0)  # sums wait at the end, so each bitmap passes few adders
                either, carry = either ^ c, carry | (either & c)
            column.append(either)
            if k + 1 == len(columns):
                columns.append([])
            columns[k + 1].append(carry)
        out.append(column[0] if column else None)
    return out


def kth_largest(slices: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest number in ``slices`` among the ``rows`` of a bitmap, or the smallest if there are fewer."""
    value, tied, above = 0, rows, 0
    for power in range(len(slices) - 1, -1, -1):
        ones = tied & slices[power]
        n = int(np.bitwise_count(ones).sum())
        if above + n >= k:
            value, tied = value + (1 << power), ones
        else:
            above, tied = above + n, tied & ~slices[power]
    return value


def at_least(slices: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """Which of ``rows`` have a number of at least ``value``."""
    if value <= 0:
        return rows
    if value >> len(slices):
        return np.zeros_like(rows)
    tied, above = rows, np.zeros_like(rows)
    for power in range(len(slices) - 1, -1, -1):
        if value >> power & 1:
            tied = tied & slices[power]
        else:
            above, tied = above | (tied & slices[power]), tied & ~slices[power]
    return above | tied


def _bitmaps(bits: np.ndarray) -> np.ndarray:
    """Bitmaps of 64-bit words, one for each row of ``bits``."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    whole = np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)])
    return np.ascontiguousarray(whole).view(np.uint64)


@dataclass
class Block:
    """Some vectors and the slices of their components."""

    ids: np.ndarray
    vectors: np.ndarray
    low: int  #: smallest component; slices count from there
    dropped: int  #: bits of a component below the slices
    slices: np.ndarray  #: bitmaps by component and bit
    unlike: np.ndarray  #: the same with every bit turned over, for negative components of a query
    residual: float  #: largest length of what the slices leave out of a vector

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Block:
        low = int(vectors.min(initial=0))
        above = vectors - low
        dropped = max(0, int(above.max(initial=0)).bit_length() - SLICE_BITS)
        steps = above >> dropped
        slices = np.stack([_bitmaps((steps.T >> bit & 1).astype(bool)) for bit in range(SLICE_BITS)], axis=1)
        rest = (above - (steps << dropped)) - ((1 << dropped) - 1) / 2  # from the middle of each step
        residual = float(np.sqrt((rest**2).sum(axis=1).max(initial=0)))
        return cls(ids, vectors.astype(np.int32), low, dropped, slices, ~slices, residual)

    def candidates(self, query: np.ndarray, own: int, k: int, least: int | None) -> np.ndarray:
        """Places of all vectors that can be among the ``k`` best and reach a score of ``least``; not those with the id ``own``."""
        rows = _bitmaps(self.ids != own)
        columns: list[list[np.ndarray]] = [[] for _ in range(int(np.abs(query).max(initial=0)).bit_length() + SLICE_BITS)]
        for component, weight in enumerate(query.tolist()):
            of = self.slices[component] if weight > 0 else self.unlike[component]
            for power in range(abs(weight).bit_length()):
                if abs(weight) >> power & 1:
                    for bit in range(SLICE_BITS):
                        columns[power + bit].append(of[bit])
        sums = [np.zeros_like(rows) if x is None else x for x in added(columns)]
        # a score is step * sum + shift, give or take the error
        step = 1 << self.dropped
        negative = int(-query[query < 0].sum())
        shift = self.low * int(query.sum()) + (step - 1) / 2 * int(query.sum()) - step * ((1 << SLICE_BITS) - 1) * negative
        error = self.residual * float(np.sqrt((query.astype(float) ** 2).sum())) * (1 + 1e-9) + 1
        wanted = kth_largest(sums, rows, k) - 2 * error / step
        if least is not None:
            wanted = max(wanted, (least - error - shift) / step)
        found = at_least(sums, rows, int(np.floor(wanted)))
        return np.flatnonzero(np.unpackbits(found.view(np.uint8), count=len(self.ids), bitorder="little"))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Block]:
    """Blocks of the vectors, each cut or padded to ``width`` components."""
    ids, vectors = [], []
    for batch in batches:
        ids.append(batch.column("vec_id").to_numpy())
        vectors.append(padded(batch.column("vector"), width))
        if sum(x.size for x in vectors) >= BLOCK_COMPONENTS:
            yield Block.of(np.concatenate(ids), np.concatenate(vectors))
            ids, vectors = [], []
    if ids:
        yield Block.of(np.concatenate(ids), np.concatenate(vectors))


def _best_of_tasks(vectors: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """The ``k`` best vectors that each task has for each query."""
    own, width = asked["vec_id"].to_numpy(), max(1, pa.compute.max(pa.compute.list_value_length(asked["vector"])).as_py())
    queries = padded(asked["vector"].combine_chunks(), width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(own)
        for block in _blocks(batches, width):
            for n, (ids, scores) in enumerate(best):
                at = block.candidates(queries[n], own[n], k, scores[-1] if len(scores) == k else None)
                best[n] = _best(np.concatenate([ids, block.ids[at]]), np.concatenate([scores, block.vectors[at] @ queries[n]]), k)
        ids, scores = (np.concatenate(x) for x in zip(*best))
        yield pa.record_batch([np.repeat(own, [len(x) for x, _ in best]), ids, scores], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, all if there are fewer.

    Both tables have ``vec_id`` and ``vector``, whole numbers as from
    :func:`quantised`. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go to the smaller ``vec_id``. A query is never its
    own answer. Rows without id or vector take no part. A vector shorter than
    the query counts as one with zeros at its end. Repeated rows are answers of
    their own; a query given more than once is asked once, with the smallest of
    its vectors. No queries, or no other vectors, give no rows.
    """
    vectors, queries = (df.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL") for df in (vectors, queries))
    queries = kept_table(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vector_queries")
    sets = -(-queries.count() // QUERIES_AT_ONCE)
    if sets > 1:
        vectors = kept_table(vectors, "vectors")
    folder = new_run_dir(vectors.sparkSession, "nearest_vectors")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = "query_id long, rank int, vec_id long, score long"
    for number in range(sets):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(sets)) == number).toArrow()
        if len(asked):
            found = _best_of_tasks(vectors, asked, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            write_table(found.select("query_id", "rank", "vec_id", "score"), f"{folder}/set={number}")
    if not sets:
        return vectors.sparkSession.createDataFrame([], ranked)
    return vectors.sparkSession.read.schema(ranked).parquet(folder).select("query_id", "rank", "vec_id", "score")
