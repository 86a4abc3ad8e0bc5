"""Exact top-k search by inner product in a paged metric tree.

With one more coordinate all vectors have the same norm, and the largest inner
product becomes the smallest distance.  Vectors are kept in pages around
routing vectors, with their distance to the routing vector; a page knows its
covering radius.  A query first visits the page of its nearest routing vector.
The k-th best distance found there rules out, by the triangle inequality, whole
pages by their radius and, in the pages it still has to visit, single vectors
by their stored distance, without computing anything for them.

Routing vectors come from a bounded sample; every vector is in a page, and
large pages are cut into slices, so no task holds an unbounded group.  Of equal
vectors only the k + 1 smallest ids are kept, as no other can be in a result.

Defined results: vectors that are null or hold a null or non-finite component
take no part, nor do those with a null id, those so long that their scores
might not fit in 64 bits, or with another length than the most common one; rows that agree in id and vector
count once; ties go to the smaller id; a table without queries gives an empty
result; columns other than id and vector are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from behavio.llm.tables import read_table, stored

PAGE, MOST_PAGES, SAMPLE = 2048, 1024, 20_000
SLACK = 1e-6  # relative, for the rounding of distances; scores are exact
FOUND = "query_id long, vec_id long, score long"


def rows_of(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """A list column of whole numbers as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def distances(rows: np.ndarray, pivots: np.ndarray, norm2: float, stored_rows: bool) -> np.ndarray:
    """From each row to each routing vector, with the coordinate that makes stored vectors equally long."""
    own, other = (rows**2).sum(1), (pivots**2).sum(1)
    extra = np.sqrt(np.maximum(norm2 - other, 0))
    lift = np.sqrt(np.maximum(norm2 - own, 0)) if stored_rows else np.zeros(len(rows))
    return np.sqrt(np.maximum(own[:, None] + other - 2 * rows @ pivots.T + (lift[:, None] - extra) ** 2, 0))


def visited(pages: DataFrame, visits: DataFrame, k: int, kind: type) -> DataFrame:
    """The best ``k`` of each page slice for each query sent there: ``query_id, vec_id, score``.

    Inner products are exact in numbers of ``kind``.
    """

    def run(page: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if page.num_rows and queries.num_rows:
            page = page.sort_by("distance")
            entries, away, ids = rows_of(page["vector"], kind), page["distance"].to_numpy(), page["ids"].to_pylist()
            firsts = np.array([own[0] for own in ids])
            facts = zip(queries["query_id"].to_pylist(), rows_of(queries["vector"], kind), queries["distance"].to_pylist(), queries["reach"].to_pylist(), strict=True)
            for query_id, query, distance, reach in facts:
                start, end = np.searchsorted(away, [distance - reach, distance + reach])
                scores = entries[start:end] @ query
                if len(scores) > k + 1:
                    near = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1])
                else:
                    near = np.arange(len(scores))
                near = near[np.lexsort((firsts[start + near], -scores[near]))[: k + 1]]
                best = sorted((-int(scores[i]), vec_id) for i in near.tolist() for vec_id in ids[start + i] if vec_id != query_id)
                found += [(query_id, vec_id, -score) for score, vec_id in best[:k]]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(["query_id", "vec_id", "score"], columns, strict=True)})

    return pages.groupBy("page", "slice").cogroup(visits.groupBy("page", "slice")).applyInArrow(run, FOUND)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other rows with the largest inner product of ``floor(scale * x)``."""
    session = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    # Null or NaN if a component is, and no less than the squared length of the whole numbers.
    bound = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (F.abs(x.cast("double")) * scale + 1) ** 2)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(bound < 2.0**63, F.lit(False))).select("vec_id", is_query.alias("is_query"), whole.alias("vector"), bound.alias("bound"))
    rows = rows.withColumns({"print": F.xxhash64("vector"), "print2": F.xxhash64(F.lit(1), "vector")})
    length = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows"), F.max("bound").alias("bound")).orderBy(F.desc("rows"), "length").first()
    if length is None:
        return session.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Doubles are exact, and faster, up to 2**53; longer vectors are multiplied as whole numbers.
    kind, stored_as = (np.float64, "array<int>") if length.bound < 2.0**53 else (np.int64, "array<long>")
    rows = rows.where(F.size("vector") == length.length).withColumn("vector", F.col("vector").cast(stored_as))

    in_print = Window.partitionBy("print", "print2").orderBy("vec_id")
    kept = rows.select("vec_id", "vector", "print", "print2").groupBy("print", "print2", "vec_id").agg(F.first("vector").alias("vector"))
    kept = kept.withColumn("number", F.row_number().over(in_print)).where(F.col("number") <= k + 1)
    once = stored(kept.groupBy("print", "print2").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("vector").alias("vector")))
    norm2, count = once.agg(F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)), F.count("*")).first()
    sample = rows_of(once.orderBy("print", "print2").limit(SAMPLE).select("vector").toArrow()["vector"])
    pivots = sample[: min(MOST_PAGES, len(sample), math.ceil(count / PAGE))]
    norm2 = float(norm2)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = distances(rows_of(batch.column("vector")), pivots, norm2, True)
                page = away.argmin(1)
                yield pa.RecordBatch.from_arrays([pa.array(page.astype(np.int32)), pa.array(away[np.arange(len(page)), page]), *batch.columns], ["page", "distance", *batch.schema.names])

    pages = stored(once.select("ids", "vector").mapInArrow(placed, f"page int, distance double, ids array<long>, vector {stored_as}"))
    radius, slices = np.full(len(pivots), -np.inf), np.zeros(len(pivots), np.int64)
    for row in pages.groupBy("page").agg(F.max("distance").alias("radius"), F.count("*").alias("rows")).collect():
        radius[row.page], slices[row.page] = row.radius, math.ceil(row.rows / PAGE)
    cuts = F.element_at(F.array(*map(F.lit, slices.tolist())), F.col("page") + 1)
    pages = pages.withColumn("slice", F.pmod(F.xxhash64("ids"), cuts).cast("int"))

    def sent(first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                queries = rows_of(batch.column("vector"))
                away = distances(queries, pivots, norm2, False)
                nearest = np.where(slices > 0, away, np.inf).argmin(1)
                kth = batch.column("kth").to_numpy(zero_copy_only=False).astype(np.float64)  # NaN where fewer than k are known
                reach2 = (queries**2).sum(1) + norm2 - 2 * kth
                reach = np.where(np.isnan(kth), np.inf, np.sqrt(np.maximum(reach2, 0)) * (1 + SLACK) + SLACK * math.sqrt(norm2) + SLACK)
                at_nearest = np.arange(len(pivots)) == nearest[:, None]
                query, page = np.nonzero(at_nearest if first else ~at_nearest & (slices > 0) & (away - radius <= reach[:, None]))
                copies = slices[page]
                part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                query, page = np.repeat(query, copies), np.repeat(page, copies)
                taken = batch.select(["query_id", "vector"]).take(pa.array(query))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(page.astype(np.int32)), pa.array(part.astype(np.int32)), *taken.columns, pa.array(away[query, page]), pa.array(reach[query])],
                    ["page", "slice", "query_id", "vector", "distance", "reach"])

        return run

    visit = f"page int, slice int, query_id long, vector {stored_as}, distance double, reach double"
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    queries = stored(rows.where("is_query").groupBy(F.col("vec_id").alias("query_id")).agg(F.first("vector").alias("vector")))
    near = stored(ranked(visited(pages, queries.withColumn("kth", F.lit(None).cast("double")).mapInArrow(sent(True), visit), k, kind)))
    known = queries.join(near.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("kth")), "query_id", "left")
    far = visited(pages, known.mapInArrow(sent(False), visit), k, kind)
    return ranked(near.drop("rank").unionByName(far)).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50, among all others."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
