"""A stored index of vectors, and the most similar others of each vector by cosine.

The index deals the different directions of all vectors into cells around centres, which k-means finds
on a bounded sample.  A search looks into the cells nearest to a vector.  How many those are is measured
when the index is built, by exact neighbours of some vectors over the whole index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources.sinks import materialize, write_table

SAMPLE = 200_000    # about how many directions the centres are fitted on at most
CELL = 2_000        # directions in a cell, on average; more where the sample is too small for so many centres
TESTED = 200        # directions whose exact neighbours are found to measure recall
BLOCK = 20_000      # directions that a task compares with as many others at once
STEP = 500          # directions whose similarities are held at once
RECALL = 0.95
NEIGHBOURS = "direction long, neighbour long, similarity double"


def directions(vectors: DataFrame) -> DataFrame:
    """``vectors`` (vec_id, embedding) with ``unit``, scaled to length one, and ``direction``, a key that
    equal directions share.  Vectors without a direction, or with a missing or infinite element, are left out.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    good = (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    # Scaled by the largest element first, as squares of very large or small numbers have no double.
    scaled = vectors.where(good).select("vec_id", numbers.alias("x"), largest.alias("top")).where("top > 0").select(
        "vec_id", F.transform("x", lambda x: x / F.col("top")).alias("x"))
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, x: total + x * x))
    units = scaled.select("vec_id", "x", length.alias("length")).select(
        "vec_id", F.transform("x", lambda x: F.round(x / F.col("length"), 9) + 0.0).alias("unit"))
    return units.select("vec_id", F.col("unit").cast("array<float>").alias("unit"), F.xxhash64("unit").alias("direction"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float32)


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The k most similar rows of each query, itself left out."""
    held, names, k = _matrix(rows["unit"]), rows["direction"].to_numpy(), min(k, len(rows))
    for start in range(0, len(queries), STEP):
        part = queries.iloc[start:start + STEP]
        asked = part["direction"].to_numpy()
        similar = np.clip(_matrix(part["unit"]) @ held.T, -1, 1)
        similar[asked[:, None] == names[None, :]] = -np.inf
        at = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        best = pd.DataFrame({"direction": np.repeat(asked, k), "neighbour": names[at].ravel(),
                             "similarity": np.take_along_axis(similar, at, axis=1).ravel().astype(float)})
        yield best[best["similarity"] > -np.inf]


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("direction").orderBy(F.desc("similarity"), "neighbour")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


@dataclass(frozen=True)
class VectorIndex:
    """An index of vectors of one length, stored under ``path``.

    Its tables: ``members`` (vec_id, direction, unit), ``cells`` (cell, direction, unit), ``centres``
    (cell, centre) and ``recall`` (probes, recall, used): the share of exact neighbours that a search of
    so many cells finds, and the number that searches use.
    """

    path: str
    centres: np.ndarray
    probes: int

    @staticmethod
    def build(units: DataFrame, path: str, k: int = 10) -> VectorIndex:
        """Indexes :func:`directions` of one length for searches of k neighbours."""
        spark = units.sparkSession
        members = write_table(units, f"{path}/members")
        distinct = materialize(members.groupBy("direction").agg(F.first("unit").alias("unit")), "distinct")
        n = distinct.count()
        cells = max(1, min(math.ceil(n / CELL), SAMPLE // 20))
        # The keys are hashes, so this takes directions at random.
        sample = distinct.where(F.pmod("direction", F.lit(max(1, n // SAMPLE))) == 0)
        fitted = KMeans(k=cells, maxIter=8, seed=1).fit(sample.select(array_to_vector("unit").alias("features"))).clusterCenters() \
            if cells > 1 else [np.zeros(1)]
        write_table(spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(fitted)], "cell int, centre array<double>"),
                    f"{path}/centres")
        index = VectorIndex(path, np.array(fitted), 1)
        write_table(index._placed(distinct, 1).drop("rank"), f"{path}/cells")
        recall = materialize(index._recall_by_probes(spark, k), "recall")
        enough = recall.where(F.col("recall") >= RECALL).agg(F.min("probes")).first()[0] or 1
        write_table(recall.withColumn("used", F.col("probes") == enough), f"{path}/recall")
        return VectorIndex(path, index.centres, enough)

    @staticmethod
    def open(spark: SparkSession, path: str) -> VectorIndex:
        """An index that was built before."""
        centres = spark.read.parquet(f"{path}/centres").orderBy("cell").collect()
        used = spark.read.parquet(f"{path}/recall").where("used").first()
        return VectorIndex(path, np.array([r.centre for r in centres]), used.probes if used else 1)

    def _placed(self, rows: DataFrame, cells: int) -> DataFrame:
        """Rows (direction, unit) once for each of their nearest cells, with the cell's rank from 1."""
        centres, cells = self.centres, min(cells, len(self.centres))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), STEP):
                    part = batch.iloc[start:start + STEP]
                    far = (centres ** 2).sum(1) - 2 * _matrix(part["unit"]) @ centres.T if len(centres) > 1 else np.zeros((len(part), 1))
                    nearest = np.argsort(far, axis=1, kind="stable")[:, :cells]
                    yield part.loc[part.index.repeat(cells)].assign(cell=nearest.ravel(), rank=np.tile(np.arange(1, cells + 1), len(part)))

        return rows.select("direction", "unit").mapInPandas(run, "direction long, unit array<float>, cell int, rank int")

    def _recall_by_probes(self, spark: SparkSession, k: int) -> DataFrame:
        """Share of exact neighbours found for each number of cells searched: probes, recall."""
        stored = spark.read.parquet(f"{self.path}/cells")
        queries = stored.orderBy("direction").limit(TESTED).select("direction", "unit").toPandas()

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield from _best(queries, batch, k)

        exact = _top(stored.select("direction", "unit").mapInPandas(run, NEIGHBOURS), k)
        homes = exact.join(stored.select(F.col("direction").alias("neighbour"), "cell"), "neighbour")
        tested = stored.join(F.broadcast(exact.select("direction").distinct()), "direction", "left_semi")
        ranks = homes.join(self._placed(tested, len(self.centres)).drop("unit"), ["direction", "cell"])
        counts = ranks.groupBy(F.col("rank").alias("probes")).agg(F.count(F.lit(1)).alias("n"))
        # One row for each cell at most.
        return counts.select("probes", (F.sum("n").over(Window.orderBy("probes")) / F.sum("n").over(Window.partitionBy())).alias("recall"))

    def neighbours(self, spark: SparkSession, k: int = 10) -> DataFrame:
        """The k most similar others of every indexed vector: vec_id, neighbour_id, similarity_rank, similarity.

        Vectors of one direction are equally similar to all others, so each direction is searched once,
        and only the k + 1 smallest ids of a direction can be among the neighbours.
        """
        stored = spark.read.parquet(f"{self.path}/cells")
        members = spark.read.parquet(f"{self.path}/members").select("vec_id", "direction")
        found = _top(self._searched(stored, k), k)
        itself = stored.select("direction", F.col("direction").alias("neighbour"), F.lit(1.0).alias("similarity"))
        by_id = Window.partitionBy("direction").orderBy("vec_id")
        first = members.withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1).select(
            F.col("direction").alias("neighbour"), F.col("vec_id").alias("neighbour_id"))
        # One more than asked for, as a vector isn't its own neighbour.
        by_similarity = Window.partitionBy("direction").orderBy(F.desc("similarity"), "neighbour_id")
        near = (found.unionByName(itself).join(first, "neighbour").withColumn("place", F.row_number().over(by_similarity))
                .where(F.col("place") <= k + 1).groupBy("direction")
                .agg(F.array_sort(F.collect_list(F.struct("place", "neighbour_id", "similarity"))).alias("near")))
        others = F.slice(F.filter("near", lambda x: x["neighbour_id"] != F.col("vec_id")), 1, k)
        return members.join(near, "direction").select("vec_id", F.posexplode(others)).select(
            "vec_id", "col.neighbour_id", (F.col("pos") + 1).alias("similarity_rank"), "col.similarity")

    def _searched(self, stored: DataFrame, k: int) -> DataFrame:
        """For every direction, the best k of each block of rows in the cells that are searched for it.

        Cells are cut into blocks of rows and of queries by their true sizes, so that no task holds more
        than a block of each, however many vectors crowd into a cell.
        """
        asked = self._placed(stored, self.probes)
        blocks = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
        sizes = F.broadcast(materialize(blocks(stored, "row_blocks").join(blocks(asked, "query_blocks"), "cell"), "sizes"))
        own = lambda n: F.pmod(F.xxhash64("direction"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        keys = ["cell", "row_block", "query_block"]
        rows = stored.join(sizes, "cell").select("cell", own("row_blocks").alias("row_block"), every("query_blocks").alias("query_block"), "direction", "unit")
        queries = asked.join(sizes, "cell").select("cell", every("row_blocks").alias("row_block"), own("query_blocks").alias("query_block"), "direction", "unit")

        def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            if asked.empty or held.empty:
                return pd.DataFrame({"direction": [], "neighbour": [], "similarity": []})
            return pd.concat(_best(asked, held, k))

        return queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(run, NEIGHBOURS)


def nearest_vectors(vectors: DataFrame, path: str, k: int = 10) -> DataFrame:
    """The k most similar others of each vector (vec_id, embedding); one index is stored for each length of vectors."""
    spark = vectors.sparkSession
    units = materialize(directions(vectors), "units")
    lengths = [r[0] for r in units.select(F.size("unit")).distinct().collect()]
    found = [VectorIndex.build(units.where(F.size("unit") == n), f"{path}/length={n}", k).neighbours(spark, k) for n in sorted(lengths)]
    return reduce(DataFrame.unionByName, found, spark.createDataFrame(
        [], "vec_id long, neighbour_id long, similarity_rank int, similarity double"))
