"""Approximate nearest neighbours over a neighbour graph built by NN-descent.

A first graph links vectors that fall into the same leaf of random trees.  Each split
halves the vectors that reach it, so dense groups are split as finely as sparse ones.
Each round then joins every vector's neighbours with each other, since neighbours of
neighbours are likely neighbours, and keeps the nearest, until few links change.  Queries
walk the graph greedily: they expand the nearest vectors found so far until none of the
nearest is left to expand.

Distances are sums of squared differences in double precision throughout, so that near
copies are told apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import written

#: Neighbours kept for each vector, and how many of the vectors that chose it join them in a round.
DEGREE, REVERSE = 48, 24
#: Random trees for the first graph, and about how many vectors share a leaf.
TREES, LEAF = 4, 1000
#: Sampled vectors that shape one leaf, and the most components that all of them may have.
SHAPING, SAMPLED = 32, 8_000_000
#: Rounds end when fewer than this share of the links is new.
SETTLED = 0.01
#: Candidates that a vector gets from one of its neighbours' lists in a round.
OFFERED = 10
#: Nearest vectors that a query expands and re-ranks.
BEAM = 96


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1 if len(vectors) else 1)


class Split(NamedTuple):
    """Vectors whose product with ``direction`` is above ``middle`` go to ``above``; None is a leaf."""

    direction: np.ndarray
    middle: float
    below: Split | None
    above: Split | None


def _grown(sample: np.ndarray, random: np.random.Generator) -> Split | None:
    """A tree whose splits halve the sample along the line between two of its vectors."""
    if len(sample) < 2 * SHAPING:
        return None
    a, b = sample[random.choice(len(sample), 2, replace=False)]
    along = sample @ (a - b)
    middle = float(np.median(along))
    above = along > middle
    if not above.any():
        return None
    return Split(a - b, middle, _grown(sample[~above], random), _grown(sample[above], random))


def _leaves(vectors: np.ndarray, tree: Split | None) -> np.ndarray:
    """Number of the leaf that each vector falls into."""
    found = np.ones(len(vectors), np.int64)
    todo = [(tree, np.arange(len(vectors)))]
    while todo:
        split, rows = todo.pop()
        if split and len(rows):
            above = vectors[rows] @ split.direction > split.middle
            found[rows] = 2 * found[rows] + above
            todo += [(split.below, rows[~above]), (split.above, rows[above])]
    return found


def _nearest(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and squared distances of each vector's ``k`` nearest others, in any order."""
    gaps = np.zeros((len(vectors), len(vectors)))
    apart = np.empty_like(gaps)
    for component in np.ascontiguousarray(vectors.T):
        np.subtract(component[:, None], component, out=apart)
        gaps += np.multiply(apart, apart, out=apart)
    np.fill_diagonal(gaps, np.inf)
    k = min(k, len(vectors) - 1)
    places = np.argpartition(gaps, k - 1, axis=1)[:, :k]
    return places, np.take_along_axis(gaps, places, axis=1)


def _join_runs(batches: Iterator[pa.RecordBatch], k: int, most: int) -> Iterator[pa.RecordBatch]:
    """Links (node, neighbour, gap) among the rows (meet, node, worst, vector) of each run of equal ``meet``.

    Only links nearer than a node's ``worst`` are made.  Runs longer than ``most`` are
    joined in parts, so that memory is bounded.
    """
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held is not None else rows
        meet = held["meet"].to_numpy()
        if len(meet) and meet[0] != meet[-1] or len(meet) >= most:
            last = int(np.searchsorted(meet, meet[-1])) or len(meet) // most * most
            yield _joined(held[:last], k, most)
            held = held[last:]
    if held is not None:
        yield _joined(held, k, most)


def _joined(rows: pa.Table, k: int, most: int) -> pa.RecordBatch:
    rows = rows.combine_chunks()
    meet, nodes, worst = (rows[x].to_numpy() for x in ("meet", "node", "worst"))
    edges = np.flatnonzero(np.diff(meet)) + 1
    edges = [0, *edges.tolist(), len(meet)]
    vectors = _matrix(rows["vector"].combine_chunks())
    found = [(nodes[:0], nodes[:0], worst[:0])]
    for first, end in zip(edges[:-1], edges[1:], strict=True):
        for a in range(first, end, most):
            b = min(a + most, end)
            if b - a > 1:
                places, gaps = _nearest(vectors[a:b], k)
                i, j = np.nonzero(gaps < worst[a:b, None])
                found.append((nodes[a + i], nodes[a + places[i, j]], gaps[i, j]))
    columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["node", "neighbour", "gap"])


def _linked(rows: DataFrame, k: int, most: int) -> DataFrame:
    """Links within each ``meet``; the parts of a large one are drawn anew for each ``meet``."""
    rows = rows.select("meet", "node", "worst", "vector")
    rows = rows.repartition("meet").sortWithinPartitions("meet", F.xxhash64("meet", "node"))
    return rows.mapInArrow(partial(_join_runs, k=k, most=most), "node long, neighbour long, gap double")


def _best(links: DataFrame) -> DataFrame:
    """The ``DEGREE`` nearest distinct neighbours of each node, numbered by ``place``; ``new`` if no earlier round had them."""
    links = links.repartition("node").groupBy("node", "neighbour").agg(F.min("gap").alias("gap"), F.min("new").alias("new"))
    near = F.row_number().over(Window.partitionBy("node").orderBy("gap", "neighbour"))
    return links.withColumn("place", near).where(F.col("place") <= DEGREE)


def _trees(nodes: DataFrame) -> list[Split | None]:
    """Random trees over ``nodes``, shaped by a sample of bounded size."""
    n, length = nodes.agg(F.count("*"), F.max(F.size("vector"))).head()
    if n <= LEAF:
        return [None]
    wanted = min(n * SHAPING * 1.5 / LEAF, SAMPLED / length)
    drawn = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) < int(wanted / n * (1 << 40))
    sample = _matrix(nodes.where(drawn).select("vector").toArrow()["vector"].combine_chunks())
    random = np.random.default_rng(0)
    return [_grown(sample, random) for _ in range(TREES)]


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """Links (``node``, ``neighbour``, ``gap``, ``place``) of a table of ``node`` and ``vector``.

    ``gap`` is the squared distance.  Each round costs about ``DEGREE + REVERSE`` rows a node.
    """
    trees = _trees(nodes)

    def leaves(own: pa.Array) -> pa.Array:
        vectors = _matrix(own)
        keys = [_leaves(vectors, tree) * len(trees) + i for i, tree in enumerate(trees)]
        return pa.array(np.stack(keys, axis=1).tolist(), pa.list_(pa.int64()))

    leaf = F.arrow_udf(leaves, "array<long>").asNondeterministic()("vector")
    placed = nodes.select("node", "vector", F.explode(leaf).alias("meet"), F.lit(float("inf")).alias("worst"))
    first = _linked(placed, DEGREE // 2 if len(trees) > 1 else DEGREE, 4 * LEAF)
    links = written(_best(first.withColumn("new", F.lit(True))), "neighbour-graph")
    while len(trees) > 1:
        chosen = links.select(F.col("node").alias("meet"), F.col("neighbour").alias("node"))
        back = links.select(F.col("neighbour").alias("meet"), "node")
        drawn = F.row_number().over(Window.partitionBy("meet").orderBy(F.xxhash64("meet", "node")))
        back = back.withColumn("drawn", drawn).where(F.col("drawn") <= REVERSE).drop("drawn")
        worst = links.where(F.col("place") == DEGREE).select("node", F.col("gap").alias("worst"))
        known = nodes.join(worst, "node", "left").withColumn("worst", F.coalesce("worst", F.lit(float("inf"))))
        meeting = chosen.unionByName(back).distinct().join(known, "node")
        offered = _linked(meeting, OFFERED, DEGREE + REVERSE).withColumn("new", F.lit(True))
        links = links.drop("place").withColumn("new", F.lit(False)).unionByName(offered)
        links = written(_best(links), "neighbour-graph")
        if links.agg(F.avg(F.col("new").cast("int"))).head()[0] < SETTLED:
            break
    return links.drop("new")


def _gap(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(((_matrix(a) - _matrix(b)) ** 2).sum(axis=1))


def _walk(starts: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The nearest ``BEAM`` nodes (``query``, ``node``) that greedy search finds from each query's own node."""
    own = starts.join(nodes, "node").select("query", F.col("vector").alias("asked"))
    pool = starts.select("query", "node", F.lit(0.0).alias("gap"), F.lit(False).alias("expanded"))
    nearest = Window.partitionBy("query").orderBy("gap", "node")
    steps = links.select("node", F.col("neighbour").alias("next"))
    pool = written(pool, "search")
    while not pool.where("not expanded").isEmpty():
        reached = pool.where("not expanded").join(steps, "node").select("query", F.col("next").alias("node")).distinct()
        new = reached.join(pool, ["query", "node"], "left_anti").join(nodes, "node").join(own, "query")
        new = new.select("query", "node", F.arrow_udf(_gap, "double")("vector", "asked").alias("gap"), F.lit(False).alias("expanded"))
        pool = pool.withColumn("expanded", F.lit(True)).unionByName(new)
        pool = written(pool.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= BEAM).drop("place"), "search")
    return pool.select("query", "node")


def usable(vector: Column) -> Column:
    """True for vectors that are not null, hold no null or non-finite component, and are not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors found for each row of ``vectors`` that ``asked`` holds for.

    Distance is Euclidean, in double precision; ties go to the smaller id.  Equal vectors
    are one node of the graph, however many there are.  Repeated rows count once, as queries and
    as neighbours; an id with several vectors is one query for each, and no neighbour of itself.
    Rows with an unusable vector or no id take no part.  All vectors have one length.  Returns ``query_id``, ``rank`` (from 1),
    ``id_col`` and ``score``.
    """
    valid = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    valid = valid.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), asked.alias("asked"))

    # Of equal vectors, only the k + 1 smallest ids can be among anyone's nearest.
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    copies = valid.withColumn("copy", first).where(F.col("copy") <= k + 1)
    nodes = copies.groupBy("vector").agg(F.collect_set("id").alias("ids")).withColumn("node", F.monotonically_increasing_id())

    nodes = written(nodes, "vectors")
    plain = nodes.select("node", "vector")
    queries = valid.where("asked").select(F.col("id").alias("query_id"), F.col("vector").alias("query_vector")).distinct()
    queries = queries.join(nodes, F.col("query_vector") == F.col("vector")).withColumn("query", F.monotonically_increasing_id())
    queries = written(queries.select("query", "query_id", "query_vector", "node"), "queries")
    found = _walk(queries.select("query", "node"), plain, neighbour_graph(plain))

    exact = found.join(nodes.select("node", "vector", "ids"), "node").join(queries.drop("node"), "query")
    scored = exact.select("query", "query_id", "ids", F.sqrt(F.arrow_udf(_gap, "double")("vector", "query_vector")).alias("score"))
    each = scored.select("query", "query_id", "score", F.explode("ids").alias("id")).where("id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    ranked = each.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of each embedding whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
