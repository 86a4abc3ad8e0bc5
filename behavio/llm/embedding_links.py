"""Near-duplicate vectors by a forest of random-projection trees.

Each tree parts the vectors again and again by a random projection, where few
of them lie and both sides stay large.  Vectors near that place go to both
sides, so close pairs are seldom parted, and pairs that one tree parts meet in
another.  A node is split until a leaf's number of vectors is reached, however
many there are in all, unless its vectors lie too close together.  Within a leaf
all pairs are compared by cosine, those near the bound or above it in double
precision, and very large leaves in tiles.

The splits come from a bounded sample; every vector is placed in every tree.
Equal vectors are compared once and counted as often as they occur.  A leaf
gives one row for each linked vector, never its pairs: the number of links
that no earlier leaf has counted, and the smallest member of its connected set.

Defined results: a vector that is null, all zero, or holds a null, NaN or
infinite component links with nothing, and so does one whose length differs
from the most common length, or whose id is null; rows that agree in id and
vector count once and all get the same result; an empty table gives an empty
result; columns other than id and vector are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.llm.graph import components
from behavio.llm.tables import read_table, sorted_groups, stored, tiled

TREES, LEAF, MARGIN, SAMPLE, TILE = 8, 4096, 0.15, 50_000, 8192
CHUNK = 1 << 22  # cosines held at once


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of vectors of one length as rows of length one, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Forest:
    """Random-projection trees: a direction for every level, an overlap interval for every node."""

    def __init__(self, sample: np.ndarray, share: float, trees: int = TREES, margin: float = MARGIN, seed: int = 11) -> None:
        """Nodes with more than ``share`` of the sample are split."""
        least = max(8, share * len(sample))
        depth = min(24, max(0, math.ceil(1.3 * math.log2(max(1, len(sample)) / least))))  # both sides of a split share some vectors
        self.directions = np.random.default_rng(seed).standard_normal((trees, depth, sample.shape[1]))
        self.splits: list[list[np.ndarray]] = []
        for tree in range(trees):
            at, node, splits = np.arange(len(sample)), np.zeros(len(sample), np.int64), []
            for level in range(depth):
                across = sample @ self.directions[tree, level]
                split = np.full((1 << level, 2), np.inf)  # to the right from the first, to the left up to the second
                order = np.argsort(node, kind="stable")
                ends = np.searchsorted(node[order], np.arange((1 << level) + 1))
                for n in np.flatnonzero(np.diff(ends) > least).tolist():
                    values = np.sort(across[at[order[ends[n]:ends[n + 1]]]])
                    places = values[np.linspace(0.4 * len(values), 0.6 * len(values), 25).astype(int)]
                    both = np.searchsorted(values, places + margin) - np.searchsorted(values, places - margin)
                    if 2 * both.min() < len(values):
                        split[n] = places[both.argmin()] + np.array([-margin, margin])
                at, node = self.descend(at, node, across, split)
                splits.append(split)
            self.splits.append(splits)

    @staticmethod
    def descend(at: np.ndarray, node: np.ndarray, across: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = across[at] <= split[node, 1], across[at] >= split[node, 0]
        return np.concatenate([at[left], at[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``rows`` and their leaves, numbered over all trees; a row is in one or more leaves of each."""
        found = []
        for tree, splits in enumerate(self.splits):
            at, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
            for level, split in enumerate(splits):
                at, node = self.descend(at, node, rows @ self.directions[tree, level], split)
            found.append((at, (node + (tree << 24)).astype(np.int32)))
        return np.concatenate([at for at, _ in found]), np.concatenate([node for _, node in found])


def earlier_leaves(leaves: list[np.ndarray], leaf: int) -> np.ndarray:
    """A row of zeros and ones for each vector: which of all leaves before ``leaf`` it is in."""
    earlier = [own[own < leaf] for own in leaves]
    names, codes = np.unique(np.concatenate(earlier), return_inverse=True)
    inside = np.zeros((len(leaves), len(names)), np.float32)
    inside[np.repeat(np.arange(len(leaves)), [len(own) for own in earlier]), codes] = 1
    return inside


def leaf_links(placed: DataFrame, least: float) -> DataFrame:
    """From rows ``leaf, first, second, block, node, weight, leaves, vector`` sorted by tile: ``node, links, root``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["leaf", "first", "second"]):
            node, weight, block = (group[name].to_numpy() for name in ("node", "weight", "block"))
            apart = group["first"][0] != group["second"][0]  # pairs within a block are compared in its own tile
            rows = matrix(group["vector"])
            rough = rows.astype(np.float32)
            step = max(1, CHUNK // len(rows))
            # Single precision errs by less than this; a vector alone is near itself only.
            enough = np.concatenate([np.count_nonzero(rough[i:i + step] @ rough.T >= least - 1e-4, axis=1) for i in range(0, len(rows), step)])
            maybe = np.flatnonzero(enough > 1)
            if not maybe.size:
                continue
            rows, node, weight, block = rows[maybe], node[maybe], weight[maybe], block[maybe]
            inside = earlier_leaves([np.array(group["leaves"][i].as_py()) for i in maybe.tolist()], group["leaf"][0].as_py())
            links, linked, root = np.zeros(len(rows), np.int64), np.zeros(len(rows), bool), node.copy()
            step = max(1, CHUNK // len(rows))
            for i in range(0, len(rows), step):
                near = (rows[i:i + step] @ rows.T >= least) & (node[i:i + step, None] != node)
                if apart:
                    near &= block[i:i + step, None] != block
                linked[i:i + step] = near.any(1)
                links[i:i + step] = (near & (inside[i:i + step] @ inside.T == 0)) @ weight
                for k in np.flatnonzero(near.any(1)).tolist():
                    roots = np.unique(np.append(root[near[k]], root[i + k]))
                    if len(roots) > 1:
                        root[np.isin(root, roots)] = roots[0]
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(links[linked]), pa.array(root[linked])], ["node", "links", "root"])

    return placed.select("leaf", "first", "second", "block", "node", "weight", "leaves", "vector").mapInArrow(run, "node long, links long, root long")


def near_duplicates(vectors: DataFrame, least: float = 0.9, leaf: int = LEAF, trees: int = TREES, sample: int = SAMPLE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row: vectors with a cosine of at least ``least`` are linked."""
    value = F.col("embedding")
    rows = vectors.select("vec_id", value.alias("vector"), (usable(value) & F.col("vec_id").isNotNull()).alias("usable"),
                          F.xxhash64(value).alias("print"), F.xxhash64(F.lit(1), value).alias("print2"))
    ids = stored(rows.drop("vector"))
    lengths = rows.where("usable").groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    once = rows.where(F.col("usable") & (F.size("vector") == lengths.length)).groupBy("print", "print2", "vec_id").agg(F.first("vector").alias("vector"))
    nodes = stored(once.groupBy("print", "print2").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"), F.first("vector").alias("vector")))
    taken = nodes.orderBy("print", "print2").limit(sample).select("vector").toArrow()
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(matrix(taken["vector"]), leaf / max(1, lengths["count"]), trees))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at, leaves = forest.value.leaves(matrix(batch.column("vector")))
                order = np.lexsort((leaves, at))
                at, leaves = at[order], leaves[order]
                own = pa.ListArray.from_arrays(np.searchsorted(at, np.arange(batch.num_rows + 1)).astype(np.int32), leaves)
                taken = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([pa.array(leaves), *taken.columns, own.take(pa.array(at))], ["leaf", *batch.schema.names, "leaves"])

    kind = nodes.schema["vector"].dataType.simpleString()
    placed = nodes.select("node", "weight", "vector").mapInArrow(place, f"leaf int, node long, weight long, vector {kind}, leaves array<int>")
    found = stored(leaf_links(tiled(placed, "leaf", "node", TILE, few=True), least))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = nodes.drop("vector").join(links, "node", "left").join(roots, "node", "left")
    known = stored(known.select("print", "print2", F.lit(True).alias("usable"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")))
    found = ids.join(known, ["print", "print2", "usable"], "left")
    component = F.coalesce("root", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all vectors."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
