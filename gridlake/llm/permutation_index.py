"""Approximate nearest neighbours by the order in which vectors see a few pivots.

Each vector is represented by its nearest pivots, in order, and posted in the inverted files of
the first of them. A query reads the files of its own nearest pivots, ranks what it finds by the
footrule distance between the two orders, and measures true distances for the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridlake.llm.text import materialize
from gridlake.sources.tables import read_table

#: Pivots are drawn from this many rows, chosen by a hash of their id.
PIVOTS, PIVOT_ROWS = 128, 1024
#: Pivots in a representation, files a vector is posted in, and files a query reads at least.
ORDER, POSTED, READ = 64, 8, 20
#: Entries that are searched together, and how many of them get their true distance measured.
BLOCK, MEASURED = 4096, 512


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null or zero, holds only finite numbers, and is as long as most others are.

    If several lengths are equally common, the shortest counts.
    """
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    rows = vectors.select("vec_id", "embedding").where(finite).where("exists(embedding, x -> x != 0)")
    length = F.size("embedding")
    common = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(length == common["length"]) if common else rows


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Different vectors from a bounded sample, each far from those before it."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_ROWS).collect()
    if not rows:
        return np.zeros((0, 0))
    sample = np.unique(np.array([r["embedding"] for r in rows], float), axis=0)
    draw = np.random.default_rng(3).permutation(len(sample))
    return sample[draw[:count]]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivots nearest to each vector, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :ORDER].astype(np.int16)


def represent(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vec_id``, ``embedding`` and ``pivots``, the vector's nearest pivots in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                order = nearest_pivots(matrix(batch.column("embedding")), pivots)
                yield batch.append_column("pivots", pa.array(list(order), pa.list_(pa.int16())))

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, f"vec_id long, embedding {kind}, pivots array<smallint>")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def footrule(query: np.ndarray, orders: np.ndarray, pivots: int) -> np.ndarray:
    """Sum of the differences of each pivot's place in ``query`` and in each of ``orders``; absent pivots come last."""
    last = orders.shape[1]
    place = np.full(pivots, last)
    place[query] = np.arange(last)
    there = place[orders]
    return (np.abs(there - np.arange(last)) - (last - there)).sum(axis=1) + (last * (last + 1)) // 2


def search(index: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` nearest vectors found for each query, other than itself, nearest first, ties by smaller id."""
    posts = index.withColumn("file", F.explode(F.slice("pivots", 1, POSTED)))
    sizes = {r["file"]: r["count"] for r in posts.groupBy("file").count().collect()}  # one row per pivot
    blocks = F.create_map(*[F.lit(x) for file, n in sizes.items() for x in (file, -(-n // BLOCK))])
    posts = posts.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks[F.col("file")]))

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The files each query reads: its nearest ones, and more until they surely hold k others."""
        for batch in batches:
            rows, read = [], []
            for i, order in enumerate(batch.column("pivots").to_pylist()):
                held = 0
                for n, file in enumerate(order + sorted(set(sizes) - set(order))):
                    if n >= READ and held > POSTED * (k + 1):
                        break
                    if file in sizes:
                        held += sizes[file]
                        rows += [i] * -(-sizes[file] // BLOCK)
                        read += [(file, b) for b in range(-(-sizes[file] // BLOCK))]
            taken = batch.take(pa.array(rows, pa.int64()))
            yield taken.append_column("file", pa.array([f for f, _ in read], pa.int16())).append_column("block", pa.array([b for _, b in read], pa.int64()))

    def look(asked: pa.Table, posted: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if asked.num_rows and posted.num_rows:
            posted = posted.sort_by("vec_id")
            ids, vectors, orders = posted["vec_id"].to_numpy(), matrix(posted["embedding"]), matrix(posted["pivots"]).astype(int)
            for query, vector, order in zip(asked["vec_id"].to_pylist(), matrix(asked["embedding"]), matrix(asked["pivots"]).astype(int)):
                near = np.argsort(footrule(order, orders, pivots), kind="stable")[: MEASURED + 1]
                near = near[ids[near] != query]
                distance = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], distance))[:k]
                out += zip([query] * len(best), ids[near[best]].tolist(), distance[best].tolist())
        q, v, s = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})

    kind = index.schema["embedding"].dataType.simpleString()
    asked = queries.mapInArrow(files, f"vec_id long, embedding {kind}, pivots array<smallint>, file smallint, block long")
    found = asked.groupBy("file", "block").cogroup(posts.groupBy("file", "block")).applyInArrow(look, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, among all vectors."""
    vectors = usable(read_table(spark, tables_dir, "embeddings"))
    pivots = choose_pivots(vectors)
    if not len(pivots):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = materialize(represent(vectors, pivots), "permutations")
    return search(index, index.where("vec_id % 100 = 0"), pivots=len(pivots))
