"""Near-duplicate vectors: spherical k-means cells, compared in blocks within each cell.

A vector's neighbours may lie in other cells than its own. A cell's border is
the plane halfway between two centres, and a vector further from it than the
search angle has no neighbour behind it. Of the cells that can hold neighbours,
a vector visits the nearest few, so that work grows with the number of vectors;
or, on request, all of them, so that no link is lost however the cells fall.
Vectors of different lengths have no cosine, so each length has cells of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.llm.components import connected_components, with_smallest_id
from demandflow.llm.staging import staged
from demandflow.llm.tables import embeddings

#: Vectors of each length that the cells are fitted on; all vectors are assigned and compared.
FIT_VECTORS = 50_000
#: Vectors per cell aimed at, the most cells, and vectors per block of a cell.
CELL, MOST_CELLS, BLOCK = 4096, 4096, 2048
#: Cells that a vector of a large table visits, its own included.
PROBES = 3


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _centres(vectors: DataFrame, length: int, count: int) -> np.ndarray:
    """Unit centres of the cells of one vector length, fitted on a sample of bounded size.

    Too few vectors for two cells share one, whose centre does not matter.
    """
    cells, parts = min(MOST_CELLS, count // CELL), 1_000_000
    if cells < 2:
        return np.zeros((1, length))
    vectors = vectors.where(F.size("vector") == length)
    if count > FIT_VECTORS:
        vectors = vectors.where(F.pmod(F.xxhash64("row"), F.lit(parts)) < parts * FIT_VECTORS // count)
    means = KMeans(k=cells, distanceMeasure="cosine", maxIter=8, seed=1, featuresCol="v").fit(
        vectors.select(array_to_vector(F.col("vector").cast("array<double>")).alias("v")))
    centres = np.array(means.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def _visits(vectors: DataFrame, centres: dict[int, np.ndarray], threshold: float, probes: int | None) -> DataFrame:
    """Each vector in its own cell and in the nearest others that may hold a neighbour, ``probes`` in all or every one.

    ``centres`` has the cells of each vector length; they are numbered on from one length to the next.
    ``visited`` lists a vector's cells, its own (``home``) first.
    """
    cells, first = {}, 0
    for length, own in centres.items():
        apart = np.sqrt(np.maximum(2 - 2 * own @ own.T, 0))  # centres are unit vectors
        reach = np.sqrt(1 - threshold ** 2) * apart + 1e-7
        cells[length] = first, own, reach
        first += len(own)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector"))
            for length in pc.unique(lengths).to_pylist():
                first, own, reach = cells[length]
                equal = batch.filter(pc.equal(lengths, length))
                for at in range(0, len(equal), BLOCK):
                    part = equal.slice(at, BLOCK)
                    near = _unit(part.column("vector")) @ own.T
                    order = np.argsort(-near, axis=1, kind="stable")[:, :probes]
                    lag = near.max(axis=1, keepdims=True) - np.take_along_axis(near, order, axis=1)
                    row, rank = np.nonzero(lag <= np.take_along_axis(reach[order[:, 0]], order, axis=1))
                    cell = pa.array((first + order[row, rank]).astype(np.int32))
                    ends = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                    visits = part.append_column("visited", pa.ListArray.from_arrays(pa.array(ends), cell)).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*visits.columns, cell, pa.array(rank == 0)],
                                                     names=[*visits.schema.names, "cell", "home"])

    return vectors.mapInArrow(visit, "row long, copies long, vector array<float>, visited array<int>, cell int, home boolean")


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links from the vectors of one block to those of another, and a chain that joins linked ones.

        The left ones are at home in the cell. A link counts for them; it counts for the right one, too,
        if the left one does not visit its home, where it would be found again.
        """
        table = table.combine_chunks()
        unit = _unit(table.column("vector").chunk(0))
        rows, copies = table.column("row").to_numpy(), table.column("copies").to_numpy()
        left = table.column("left").to_numpy()
        a, b = rows[left], rows[~left]
        linked = (unit[left] @ unit[~left].T >= threshold) & (a[:, None] != b)
        visited = table.column("visited").chunk(0)
        homes = pc.list_element(visited, 0).to_numpy()[~left]
        i, j = np.nonzero(linked)
        missed = np.ones(len(i), bool)
        cells = visited.filter(pa.array(left))
        sizes = pc.list_value_length(cells).to_numpy()
        for place in range(sizes.max(initial=0)):
            longer = cells.filter(pa.array(sizes > place))
            at = np.full(len(a), -1)
            at[sizes > place] = pc.list_element(longer, place).to_numpy()
            missed &= at[i] != homes[j]
        back = np.bincount(j[missed], copies[left][i[missed]], len(b)).astype(np.int64)
        low_a, low_b = a.copy(), b.copy()
        top = np.iinfo(np.int64).max
        while linked.any():
            new_a = np.minimum(low_a, np.where(linked, low_b, top).min(axis=1))
            new_b = np.minimum(low_b, np.where(linked, new_a[:, None], top).min(axis=0))
            if (new_a == low_a).all() and (new_b == low_b).all():
                break
            low_a, low_b = new_a, new_b
        out = pa.table({"row": np.concatenate([a, b]), "low": np.concatenate([low_a, low_b]),
                        "n_links": np.concatenate([linked @ copies[~left], back])})
        return out.filter(pa.array((out["row"].to_numpy() != out["low"].to_numpy()) | (out["n_links"].to_numpy() > 0)))

    return compare


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                 threshold: float = 0.9, probes: int | None = None) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``threshold``.

    Each vector is compared with those of the ``probes`` nearest cells: all
    links found are right, and a few may be missed. With None it is compared
    with every cell that may hold a neighbour, and all links are found; the
    work then grows faster than the table.

    Returns one row per vector: its id, ``n_links`` (other vectors linked with
    it directly), ``component_id`` (smallest id of its group) and ``kept`` (one
    vector of each group). Vectors that are null, zero or hold a null or
    non-finite number link with nothing; others link with those of their length.
    Equal vectors are compared once; repeated rows are vectors of their own.
    """
    usable = F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    numbered = staged(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
                      .withColumn("row", F.monotonically_increasing_id())
                      .withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")
    found = numbered.where("usable")
    distinct = staged(found.groupBy("vector").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
                      .select("row", "copies", "vector"), "distinct")
    members = found.join(distinct.select(F.col("row").alias("class"), "copies", "vector"), "vector").select(
        "row", "class", "copies")
    grouped = numbered.select("id", "row").join(members, "row", "left")
    sizes = distinct.groupBy(F.size("vector").alias("length")).count().collect()
    if sizes:
        centres = {r["length"]: _centres(distinct, r["length"], r["count"]) for r in sizes}
        visits = staged(_visits(distinct, centres, threshold, probes), "visits")
        # A cell's own vectors are few beside its visitors; blocks of their own keep the copies sent to each pair few, too.
        blocks = visits.groupBy("cell").agg(F.ceil(F.count_if("home") / BLOCK).alias("own"),
                                            F.ceil(F.count("*") / BLOCK).alias("all")).where("own > 0")
        placed = visits.join(F.broadcast(blocks), "cell")

        def side(rows: DataFrame, left: bool, own: str, other: str) -> DataFrame:
            block, every = F.pmod(F.xxhash64("row"), F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
            return rows.select("cell", "row", "copies", "vector", "visited", F.lit(left).alias("left"),
                               block.alias("i" if left else "j"), every.alias("j" if left else "i"))

        pairs = side(placed.where("home"), True, "own", "all").unionByName(side(placed, False, "all", "own"))
        links = staged(pairs.groupBy("cell", "i", "j").applyInArrow(_compare(threshold), "row long, low long, n_links long"),
                       "links")
        numbers = links.groupBy("row").agg(F.sum("n_links").alias("n")).select(F.col("row").alias("class"), "n")
        groups = connected_components(links.select(F.col("row").alias("a"), F.col("low").alias("b")).distinct())
        grouped = grouped.join(numbers, "class", "left").join(groups, F.col("class") == F.col("node"), "left")
    else:
        grouped = grouped.withColumns({"n": F.lit(0), "component": F.lit(None).cast("long")})
    grouped = grouped.select(
        F.col("id").alias(id_column), "row", F.coalesce("component", "class", "row").alias("group"),
        (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"))
    return with_smallest_id(grouped, id_column).select(id_column, "n_links", "component_id", "kept")


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_vectors(embeddings(spark, data_dir), probes=PROBES)
