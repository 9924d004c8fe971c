"""Exact top-k inner products by reading sorted lists only.

Every component has a list of the candidates sorted by it.  A query reads all
lists from their best end, level by level, and keeps for each candidate a
lower and an upper bound of its score.  Reading stops once candidates that
are not yet ruled out are few; their final scores are then resolved.  No
candidate is looked up before that.

Candidates and queries are dealt into blocks of bounded size, and each pair
of blocks is one group of work.  All queries of a group read together: what a
list has shown at some depth depends only on the end it is read from.  So the
bounds of all queries are a few matrix products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 1024
#: Queries whose bounds are held at once.
QUERIES_AT_ONCE = 128
#: Parts of each list after which the bounds are compared.
DEPTHS = (1 / 4, 1 / 2)
#: Reading stops when this part of a block, or ``k`` candidates if more, can still qualify.
RESOLVED_PART = 1 / 64


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, v``: components as ``floor(scale * x)``; vectors that are null or hold null or non-finite values are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.filter("vec_id is not null and embedding is not null").filter(usable)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))


class SortedLists:
    """The sorted lists of one block of candidates."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.exact = values.astype(np.float64)
        self.ranked = np.sort(self.exact, axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest scores [queries, candidates] after ``depth`` entries of each list.

        An entry not read yet is no better than the last one read, and no
        worse than the list's end.
        """
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        from_top, from_bottom = self.ranked[-depth], self.ranked[depth - 1]
        read_top, read_bottom = self.exact >= from_top, self.exact <= from_bottom
        most = up @ np.where(read_top, self.exact, from_top).T + down @ np.where(read_bottom, self.exact, from_bottom).T
        least = up @ np.where(read_top, self.exact, self.ranked[0]).T + down @ np.where(read_bottom, self.exact, self.ranked[-1]).T
        # Rounding of very large products must not rule a match out.
        slack = 1e-13 * (np.abs(queries) @ np.abs(self.ranked[[0, -1]]).max(axis=0))[:, None]
        return least - slack, most + slack

    def top(self, own_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of each query's ``k`` best candidates but the one with its own id, best first."""
        n, found = len(self.ids), [None] * len(queries)
        few, waiting = max(k + 1, int(n * RESOLVED_PART)), np.arange(len(queries))
        for part in (*DEPTHS, 1):
            if not len(waiting):
                break
            last = part == 1 or n <= few
            weights = queries[waiting].astype(np.float64)
            least, most = self.bounds(weights, max(1, int(n * part)))
            still = []
            for row, query in enumerate(waiting):
                others = self.ids != own_ids[query]
                bar = np.partition(least[row][others], -k)[-k] if others.sum() > k else -np.inf
                likely = np.flatnonzero((most[row] >= bar) & others)
                if last or len(likely) <= few:
                    scores = self.values[likely] @ queries[query]
                    best = np.lexsort((self.ids[likely], -scores))[:k]
                    found[query] = self.ids[likely[best]], scores[best]
                else:
                    still.append(query)
            waiting = np.array(still, np.int64)
        return found


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query with the other vectors.

    Both tables have ``vec_id, v`` with integer components.  Ties go to the
    smaller ``vec_id``.  A query meets every vector but those with its own id;
    vectors of different lengths are not compared.  With fewer vectors than
    ``k``, all are returned; a row that is stored twice counts once; an empty
    table gives no rows.
    """
    vectors, queries = vectors.distinct(), queries.distinct()
    blocks = vectors.groupBy().agg(F.count(F.lit(1)).alias("n")).first().n // CANDIDATE_BLOCK + 1
    query_blocks = queries.groupBy().agg(F.count(F.lit(1)).alias("n")).first().n // QUERY_BLOCK + 1
    numbered = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = vectors.select("vec_id", "v", F.size("v").alias("width"), dealt(blocks).alias("block"), numbered(query_blocks).alias("query_block"))
    right = queries.select("vec_id", "v", F.size("v").alias("width"), numbered(blocks).alias("block"), dealt(query_blocks).alias("query_block"))

    def meet(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(asked):
            lists = SortedLists(candidates["vec_id"].to_numpy(), np.stack(candidates["v"].to_numpy()))
            own, queries = asked["vec_id"].to_numpy(), np.stack(asked["v"].to_numpy())
            for a in range(0, len(own), QUERIES_AT_ONCE):
                part = slice(a, a + QUERIES_AT_ONCE)
                for query, (ids, scores) in zip(own[part], lists.top(own[part], queries[part], k)):
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["width", "block", "query_block"]
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every 50th vector of the ``embeddings`` table."""
    vectors = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_matches(vectors, vectors.filter("vec_id % 50 = 0"))
