"""Nearest vectors from one-bit codes, with error bounds and reranking.

An index block holds some thousand vectors.  Each is taken relative to the
block's mean, scaled to length one and turned at random into a space of more
dimensions.  Of the result only the signs are kept, packed into bytes, with
two numbers: the vector's distance to the mean, and how well the signs agree
with the vector.

A query is turned likewise.  Its inner product with the signs, divided by that
agreement, estimates its inner product with the vector.  Since the turn is
random, the error is close to normal, with a spread that the agreement
determines.  So every vector gets an estimate and a lower bound of its distance.

The vectors with the best estimates are fetched and compared exactly, which
limits how far the ``k`` nearest can be.  Then every vector whose lower bound
is within that limit is fetched and compared too.

Equal vectors are indexed once, with the few ids that a result can need.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwatch.llm.tables import stored

INDEX_BLOCK, QUERY_BLOCK = 8192, 1024
#: Bits of a code for each dimension of the vectors; more bits narrow the bounds.
CODE_BITS = 4
#: Width of the error bounds in standard deviations: about one vector in 700 lies below its lower bound.
ERROR_WIDTH = 3.0
#: So many times ``k`` vectors with the best estimates limit the distance.
FIRST_MATCHES = 4
SEED = 20


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, v``: vectors in double precision, without those that are null, zero or hold null or non-finite values."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.filter("vec_id is not null and embedding is not null").filter(whole & F.exists("embedding", lambda x: x != 0))
    return rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))


@lru_cache(maxsize=2)
def random_turn(width: int) -> np.ndarray:
    """The turn [width, bits] of all vectors of a width; it keeps lengths and angles."""
    normal = np.random.default_rng([SEED, width]).normal(size=(CODE_BITS * width, width))
    return np.linalg.qr(normal)[0].T


def _scaled(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length one, and their former lengths; a zero row stays zero."""
    length = np.linalg.norm(rows, axis=1)
    return rows / np.where(length > 0, length, 1)[:, None], length


class Codes:
    """The one-bit codes of a block of vectors."""

    def __init__(self, mean: np.ndarray, bits: np.ndarray, distance: np.ndarray, agreement: np.ndarray):
        self.mean, self.bits, self.distance, self.agreement = mean, bits, distance, agreement

    @classmethod
    def of(cls, vectors: np.ndarray) -> Codes:
        mean = vectors.mean(axis=0)
        turned, distance = _scaled((vectors - mean) @ random_turn(len(mean)))
        # The inner product of a vector with its signs, scaled to length one; 0 only for a zero row.
        agreement = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
        return cls(mean, np.packbits(turned > 0, axis=1), distance, np.maximum(agreement, 1e-9))

    def estimates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The squared distances [queries, vectors] by estimate, and how much they may be off."""
        turned, distance = _scaled((queries - self.mean) @ random_turn(len(self.mean)))
        size = turned.shape[1]
        bits = np.unpackbits(self.bits, axis=1, count=size).astype(np.float64)
        signed = 2 * (turned @ bits.T) - turned.sum(axis=1)[:, None]  # bit 0 is the sign -1
        both = 2 * distance[:, None] * self.distance / self.agreement
        squares = distance[:, None] ** 2 + self.distance**2
        error = ERROR_WIDTH * np.sqrt(np.maximum(1 - self.agreement**2, 0) / max(size - 1, 1))
        return squares - both * signed / np.sqrt(size), both * error + 1e-9 * squares


CODES = "width int, block int, ids array<bigint>, mean array<double>, bits binary, distance array<double>, agreement array<double>"


def one_bit_index(points: DataFrame, block: int | None = None) -> DataFrame:
    """The codes of ``vec_id, v``, some thousand vectors in a row; vectors of different lengths lie apart."""
    block = block or INDEX_BLOCK
    blocks = points.groupBy().agg(F.count(F.lit(1)).alias("n")).first().n // block + 1

    def encode(rows: pd.DataFrame) -> pd.DataFrame:
        codes, first = Codes.of(np.stack(rows["v"].to_numpy())), rows.iloc[0]
        columns = [first["width"], first["block"], rows["vec_id"].to_numpy(), codes.mean, codes.bits.tobytes(), codes.distance, codes.agreement]
        return pd.DataFrame([columns], columns=["width", "block", "ids", "mean", "bits", "distance", "agreement"])

    dealt = points.select("vec_id", "v", F.size("v").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
    return dealt.groupBy("width", "block").applyInPandas(encode, CODES)


def likely_matches(index: DataFrame, queries: DataFrame, first: int, block: int | None = None) -> DataFrame:
    """``query_id, vec_id, estimate``: vectors that may be near a query (``vec_id, v, limit``).

    Those are the vectors whose distance may be within ``limit``.  Where that is
    null, they are the ``first`` best estimates of each index block.
    Each index block meets each block of queries once.
    """
    block = block or QUERY_BLOCK
    query_blocks = queries.groupBy().agg(F.count(F.lit(1)).alias("n")).first().n // block + 1
    numbers = index.select(F.col("width").alias("width"), F.col("block").alias("block"))
    asked = queries.select("vec_id", "v", "limit", F.size("v").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block"))
    asked = asked.join(numbers, "width")
    met = index.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def meet(blocks: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "estimate": np.zeros(0)})]
        for row in blocks.itertuples():
            ids = np.asarray(row.ids)
            codes = Codes(np.asarray(row.mean), np.frombuffer(row.bits, np.uint8).reshape(len(ids), -1), np.asarray(row.distance), np.asarray(row.agreement))
            for a in range(0, len(asked), 128):
                part = asked.iloc[a : a + 128]
                squares, error = codes.estimates(np.stack(part["v"].to_numpy()))
                limit = part["limit"].to_numpy(np.float64)[:, None] ** 2
                best = np.partition(squares, first - 1, axis=1)[:, first - 1 : first] if len(ids) > first else np.inf
                query, at = np.nonzero(np.where(np.isnan(limit), squares <= best, squares - error <= limit))
                found.append(pd.DataFrame({"query_id": part["vec_id"].to_numpy()[query], "vec_id": ids[at], "estimate": squares[query, at]}))
        return pd.concat(found)

    keys = ["width", "block", "query_block"]
    return met.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(meet, "query_id long, vec_id long, estimate double")


def euclidean(a: Column | str, b: Column | str) -> Column:
    """The distance of two arrays of doubles."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, with their Euclidean distances.

    Both tables have ``vec_id, v`` as ``usable_vectors`` returns them.  A query
    meets every vector but those with its own id, and only those of its own
    length.  Distances are exact; ties go to the smaller ``vec_id``.  A true
    neighbour is missed where its error exceeds the bounds, which is rare.
    With fewer vectors than ``k``, all are returned; a row that is stored
    twice counts once; an empty table gives no rows.
    """
    need = k + 1  # one of them may be the query itself
    # Of equal vectors only those with the least ids can be in a result.
    place = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    first_ids = vectors.distinct().withColumn("place", place).filter(F.col("place") <= need)
    points = first_ids.groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    points = stored(points.select(F.col("ids")[0].alias("vec_id"), "v", "ids"), "one_bit_points")
    asked = stored(queries.groupBy("v").agg(F.min("vec_id").alias("vec_id")), "one_bit_queries")
    index = stored(one_bit_index(points), "one_bit_index")

    def best(pairs: DataFrame, most: int) -> DataFrame:
        """The ``most`` nearest of the pairs for each query, by exact distance."""
        pairs = pairs.join(points, "vec_id").join(asked.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q")), "query_id")
        scored = pairs.select("query_id", F.explode("ids").alias("vec_id"), euclidean("v", "q").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        scored = scored.withColumn("rank", rank).filter(F.col("rank") <= most)
        return scored.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("best"))

    first = FIRST_MATCHES * need
    by_estimate = F.row_number().over(Window.partitionBy("query_id").orderBy("estimate", "vec_id"))
    some = likely_matches(index, asked.withColumn("limit", F.lit(None).cast("double")), first)
    some = best(some.withColumn("place", by_estimate).filter(F.col("place") <= first), need)
    # With fewer vectors than needed, none is too far.
    limit = F.coalesce(F.get("best", F.lit(need - 1))["score"], F.lit(float("inf")))
    limited = stored(asked.join(some.select(F.col("query_id").alias("vec_id"), limit.alias("limit")), "vec_id"), "one_bit_limits")
    nearest = best(likely_matches(index, limited, first), need)
    # Equal queries share one search; each leaves out its own id.
    nearest = asked.join(nearest.withColumnRenamed("query_id", "vec_id"), "vec_id").select("v", "best")
    own = queries.distinct().join(nearest, "v").select("vec_id", F.filter("best", lambda b: b["vec_id"] != F.col("vec_id")).alias("best"))
    ranked = own.select(F.col("vec_id").alias("query_id"), F.posexplode(F.slice("best", 1, k)).alias("at", "b"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", "b.score")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector of the ``embeddings`` table."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))
