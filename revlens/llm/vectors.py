"""Near-duplicate embeddings by hierarchical navigable small-world graphs.

Vectors are dealt into shards by hash.  One task holds a shard's graph: every
vector is a node of the lowest layer, and a fraction of each layer is on the next
one.  A search descends from the top to the nearest node it can find and then
keeps a beam of the best ones on the lowest layer.  Every distinct vector is
searched in every shard; many searches advance together in numpy.

Links are all vectors within the threshold, not a fixed number of neighbours, so
a search whose whole beam lies within it is repeated with twice the beam.  Each
shard also compares some searches with all its vectors and widens all beams until
that audit finds the demanded recall.  Cosines are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import words as W
from revlens.llm.links import components
from revlens.operators.tables import apart, materialize
from revlens.session import prepare

#: Distinct vectors in a shard at most on average, and the fewest shards.
SHARD_ROWS, LEAST_SHARDS = 50_000, 8
NEIGHBOURS = 12
BEAM = 24
RECALL = 0.98
_AUDITED = 64
_TOGETHER = 1024


class Graph:
    """A layered neighbour graph over unit vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        n = len(vectors)
        draws = (W.mix(np.arange(n, dtype=np.uint64)) >> np.uint64(11)) / float(1 << 53)
        levels = np.floor(-np.log(np.maximum(draws, 1e-300)) / np.log(NEIGHBOURS)).astype(int)
        self.entry = int(levels.argmax()) if n else 0
        top = int(levels.max(initial=0))
        self.links = [np.full((n, NEIGHBOURS * (2 if level == 0 else 1)), -1, np.int32) for level in range(top + 1)]
        # The entry comes first; the others follow in batches no larger than the graph so far.
        order = np.concatenate(([self.entry], np.delete(np.arange(n), self.entry))) if n else np.zeros(0, int)
        done = 1
        while done < n:
            batch = order[done : done + min(done, _TOGETHER)]
            self._insert(batch, levels)
            done += len(batch)

    def _insert(self, batch: np.ndarray, levels: np.ndarray) -> None:
        queries = self.vectors[batch]
        near = np.full((len(batch), 1), self.entry)
        for level in range(len(self.links) - 1, -1, -1):
            joins = np.flatnonzero(levels[batch] >= level)
            near, _ = self._beam(queries, near, level, BEAM if len(joins) else 1)
            if len(joins):
                own = batch[joins]
                others = np.where(np.eye(len(joins), dtype=bool), -2.0, queries[joins] @ queries[joins].T)
                close = np.argsort(-others, axis=1)[:, :NEIGHBOURS]
                found = np.concatenate((near[joins], own[close]), axis=1)
                self._connect(own, found, level)
            near = near[:, :4]

    def _similar(self, nodes: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Cosines of rows of ``nodes`` (-1: none) to the vectors ``to``."""
        found = np.einsum("qmd,qd->qm", self.vectors[nodes], to)
        found[nodes < 0] = -2
        return found

    def _connect(self, own: np.ndarray, found: np.ndarray, level: int) -> None:
        """Link both ways; a full node keeps its links spread over directions before its nearest ones."""
        width = self.links[level].shape[1]
        self.links[level][own] = self._spread(own, found, width)
        back = self.links[level][own]
        target, source = back.ravel(), np.repeat(own, width)
        target, source = target[target >= 0], source[target >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        nodes, at, count = np.unique(target, return_index=True, return_counts=True)
        nth = np.arange(len(target)) - np.repeat(at, count)
        incoming = np.full((len(nodes), min(int(count.max(initial=0)), 4 * width)), -1, np.int64)
        fits = nth < incoming.shape[1]
        incoming[np.repeat(np.arange(len(nodes)), count)[fits], nth[fits]] = source[fits]
        self.links[level][nodes] = self._spread(nodes, np.concatenate((self.links[level][nodes], incoming), axis=1), width)

    def _spread(self, own: np.ndarray, found: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` of the nodes ``found``: first those nearer to their owner than to a node already taken."""
        found = np.where(found == own[:, None], -1, found)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        score = self._similar(found, self.vectors[own])
        order = np.argsort(-score, axis=1)[:, : 2 * width]
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        between = np.einsum("qmd,qnd->qmn", self.vectors[found], self.vectors[found])
        taken = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            blocked = (taken[:, :i] & (between[:, i, :i] > score[:, i, None])).any(axis=1)
            taken[:, i] = ~blocked & (found[:, i] >= 0)
        rank = np.where(found < 0, 3, np.where(taken, 0, 1)) * found.shape[1] + np.arange(found.shape[1])
        best = np.take_along_axis(found, np.argsort(rank, axis=1)[:, :width], 1)
        return np.pad(best, ((0, 0), (0, width - best.shape[1])), constant_values=-1)

    def _beam(self, queries: np.ndarray, near: np.ndarray, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best nodes of a layer that a walk from ``near`` finds for each query, best first."""
        n = len(queries)
        ids = np.full((n, max(width, near.shape[1])), -1, np.int64)
        ids[:, : near.shape[1]] = near
        score = self._similar(ids, queries)
        spent = ids < 0
        active = np.arange(n)
        while len(active):
            rows = np.arange(len(active))
            open_score = np.where(spent[active], -3, score[active])
            at = open_score.argmax(axis=1)
            alive = open_score[rows, at] > -2
            active, at = active[alive], at[alive]
            if not len(active):
                break
            spent[active, at] = True
            new = self.links[level][ids[active, at]].astype(np.int64)
            new[(new[:, :, None] == ids[active][:, None, :]).any(axis=2)] = -1
            every = np.concatenate((ids[active], new), axis=1)
            scores = np.concatenate((score[active], self._similar(new, queries[active])), axis=1)
            used = np.concatenate((spent[active], new < 0), axis=1)
            best = np.argpartition(-scores, ids.shape[1] - 1, axis=1)[:, : ids.shape[1]]
            ids[active] = np.take_along_axis(every, best, 1)
            score[active] = np.take_along_axis(scores, best, 1)
            spent[active] = np.take_along_axis(used, best, 1)
        order = np.argsort(-score, axis=1)[:, :width]
        return np.take_along_axis(ids, order, 1), np.take_along_axis(score, order, 1)

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) pairs with a cosine of about ``least`` or more."""
        queries = queries.astype(np.float32)
        near = np.full((len(queries), 1), self.entry)
        for level in range(len(self.links) - 1, 0, -1):
            near, _ = self._beam(queries, near, level, 2)
        found, open_rows = [], np.arange(len(queries))
        while len(open_rows):
            ids, score = self._beam(queries[open_rows], near[open_rows], 0, beam)
            full = (score[:, -1] >= least - 1e-4) & (beam < len(self.vectors))
            row, at = np.nonzero((score >= least - 1e-4) & ~full[:, None])
            found.append((open_rows[row], ids[row, at]))
            open_rows, beam = open_rows[full], 2 * beam
        return np.concatenate([q for q, _ in found]), np.concatenate([i for _, i in found])


def _audited_beam(graph: Graph, queries: np.ndarray, least: float) -> int:
    """The first beam width whose searches find ``RECALL`` of what a full comparison finds."""
    some = np.concatenate((queries[:_AUDITED], graph.vectors[:_AUDITED]))
    true = int((some @ graph.vectors.T >= least).sum())
    beam = BEAM
    while beam < len(graph.vectors) and len(graph.within(some, least, beam)[0]) < RECALL * true:
        beam *= 2
    return beam


def _shortest_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of every node to the smallest one it reaches: as connected as a - b, one link a node."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = np.split(at, 2)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def _search(least: float):
    names = ["node", "other", "n"]

    def answer(graph: Graph, beam: int, nodes, vectors, copies, own: np.ndarray, queries: np.ndarray) -> Iterator[pa.RecordBatch]:
        query, found = graph.within(queries, least, beam)
        true = np.einsum("ij,ij->i", queries[query], vectors[found]) >= least
        true &= own[query] != nodes[found]
        query, found = query[true], found[true]
        n = np.bincount(query, copies[found], len(own)).astype(np.int64)
        none = pa.nulls(int((n > 0).sum()), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(own[n > 0]), none, pa.array(n[n > 0])], names=names)
        node, other = _shortest_forest(own[query], nodes[found])
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.nulls(len(node), pa.int64())], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, graph, beam, data = None, [], None, BEAM, None
        for batch in batches:
            keys = batch.column(0).to_numpy()
            asks = batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (asks[1:] != asks[:-1])) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(keys)]):
                if lo == hi:
                    continue
                if keys[lo] != shard:
                    shard, held, graph = keys[lo], [], None
                nodes, copies = (batch.column(i).slice(lo, hi - lo).to_numpy() for i in (2, 3))
                rows = batch.column(4).slice(lo, hi - lo).flatten().to_numpy().reshape(hi - lo, -1).astype(np.float64)
                rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                if not asks[lo]:
                    held.append((nodes, rows, copies))
                    continue
                if not held:
                    continue
                if graph is None:
                    data = [np.concatenate(part) for part in zip(*held)]
                    graph = Graph(data[1])
                    beam = _audited_beam(graph, rows.astype(np.float32), least)
                for at in range(0, len(rows), _TOGETHER):
                    part = slice(at, at + _TOGETHER)
                    yield from answer(graph, beam, *data, nodes[part], rows[part])

    return run


def near_duplicate_vectors(
    embeddings: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """One row per vector: id, n_links, component_id (smallest id its links reach) and kept.

    Vectors are linked when their cosine is ``least`` or more; ``n_links`` counts
    the other rows linked directly.  Vectors that are null or zero or hold null or
    non-finite numbers link with nothing, nor do vectors of different lengths.
    Equal vectors are one node from the start, whatever their number.  Rows
    without an id count as links but never name a component.
    """
    prepare(embeddings.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e150)) & F.exists(vector, lambda x: F.abs(x) > 1e-150)
    rows = embeddings.select(F.col(id_col).alias("id"), F.when(usable, vector).alias("vector"))
    rows = materialize(rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))))
    nodes = materialize(
        rows.where("node IS NOT NULL").groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("id").alias("lowest"), F.first("vector").alias("vector"))
    )
    shards = max(LEAST_SHARDS, -(-nodes.count() // shard_rows))
    length = F.size("vector").cast("long") * shards
    data = nodes.select((length + F.pmod("node", F.lit(shards))).alias("shard"), F.lit(False).alias("asks"), "node", "copies", "vector")
    asks = nodes.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: length + s)).alias("shard"),
        F.lit(True).alias("asks"), "node", "copies", "vector",
    )
    dealt = data.unionByName(asks).repartitionByRange(shards, "shard").sortWithinPartitions("shard", "asks")
    found = materialize(dealt.mapInArrow(_search(least), "node long, other long, n long"))
    groups = components(found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.where("n IS NOT NULL").groupBy("node").agg(F.sum("n").alias("n"))
    resolved = nodes.drop("vector").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = resolved.groupBy("component").agg(F.min("lowest").alias("component_id"))
    resolved = resolved.join(names, "component").join(counts, "node", "left").select(
        "node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        rows.drop("vector").join(apart(resolved), "node", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").cast("long").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))
    )


def run_near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
