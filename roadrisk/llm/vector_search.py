"""Approximate nearest neighbour search using learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced *regions*, and a small classifier generalises the split to the whole
vector space. Each region is then split the same way, in its own task, into *partitions* according to its row count.

Every vector is stored in its most probable partition. A query probes its top-ranked partitions, and the candidates are
reranked by exact Euclidean distance. The number of probes is tuned by measuring recall against brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    explode,
    forall,
    get,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    split,
    xxhash64,
)

from roadrisk.functions.columns import pushdown_barrier
from roadrisk.llm.partitioning import (
    Router,
    RouterTree,
    learn_partitions,
    find_nearest_neighbours,
)
from roadrisk.session import checkpoint

SAMPLE_SIZE = 16_384
PARTITION_ROWS = 2_048
BLOCK_ROWS = 8_192

_GRAPH_NEIGHBOURS = 10
_BRANCH_SCHEMA = "region bigint, weights array<double>, bias array<double>"
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_COLUMNS = ["query_id", "vec_id", "score"]


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the rows that are valid for indexing or querying.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or non-finite component.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = rows.where(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


class PartitionIndex:
    """Approximate nearest neighbour index over the output of :func:`filter_valid_vectors`.

    Only vectors with the most common dimension are indexed.

    The root router is trained on at most ``sample_size`` vectors, sampled by id hash, and each region's router on about
    as many vectors from that region. There is roughly one partition per ``partition_rows`` vectors, capped at
    ``sample_size`` partitions, so the classifiers combined are no larger than one sample. A task compares at most about
    ``block_rows`` vectors with as many queries, so skewed partitions of any size are supported, such as those caused by
    a heavily duplicated vector.
    """

    def __init__(
        self,
        rows: DataFrame,
        sample_size: int = SAMPLE_SIZE,
        partition_rows: int = PARTITION_ROWS,
        block_rows: int = BLOCK_ROWS,
        seed: int = 0,
    ):
        self._sample_size = sample_size
        self._block_rows = block_rows
        self._seed = seed
        vectors_df = checkpoint(filter_valid_vectors(rows))
        embedding_size = F.size("embedding")
        self.dimensions = (
            vectors_df.agg(mode(embedding_size, deterministic=True)).first()[0] or 1
        )
        vectors_df = vectors_df.where(embedding_size == self.dimensions)

        broadcast = rows.sparkSession.sparkContext.broadcast
        root = self._learn_trunk(vectors_df)
        branches = self._learn_branches(
            self._placed(vectors_df, broadcast(root)), len(root.bias), partition_rows
        )
        router = RouterTree(root, branches)
        self._router = broadcast(router)
        self.vectors = checkpoint(self._placed(vectors_df, self._router))
        self.sizes = _counts(self.vectors, "partition", router.bounds[-1])

    def search(self, queries_df: DataFrame, k: int, probes: int) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The result has ``query_id``, a one-based ``rank``, ``vec_id`` and the distance as ``score``. Queries are
        validated like the indexed rows and never match their own id. Each query searches ``probes`` partitions, or more
        if those contain too few vectors. Probing all partitions gives an exact search. Ties go to the lower id.
        """
        queries_df = filter_valid_vectors(queries_df).where(
            F.size("embedding") == self.dimensions
        )
        return self._search(queries_df, k, probes).select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall_by_probes(self, k: int, num_queries: int = 256) -> np.ndarray:
        """Return recall@k for each number of probes, starting at 1.

        Ground truth comes from a brute-force search for ``num_queries`` indexed vectors, sampled by hash. The queries
        are broadcast, so the index is scanned once and is not shuffled.
        """
        if self.sizes.sum() < 2:
            return np.ones(len(self.sizes))
        sample_table = (
            self.vectors.orderBy(xxhash64(lit("trial"), "vec_id"))
            .limit(num_queries)
            .toArrow()
        )
        dimensions = self.dimensions
        points, ids = _unpack(sample_table, dimensions)
        queries_bc = self.vectors.sparkSession.sparkContext.broadcast((points, ids))

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                query_idx, vec_idx, distances = find_nearest_neighbours(
                    *queries_bc.value, *_unpack(batch, dimensions), k
                )
                columns = [
                    pa.array(query_idx),
                    batch["vec_id"].take(vec_idx),
                    pa.array(distances),
                ]
                yield pa.record_batch(
                    [*columns, batch["partition"].take(vec_idx)],
                    [*_RESULT_COLUMNS, "partition"],
                )

        ground_truth = _top_k_per_query(
            self.vectors.mapInArrow(search_exact, f"{_RESULT_SCHEMA}, partition int"), k
        ).toArrow()
        partition_ranks = np.vstack(
            [ranking.argsort(axis=1) for ranking in self._router.value.rankings(points)]
        )
        probes = partition_ranks[
            ground_truth["query_id"].to_numpy(), ground_truth["partition"].to_numpy()
        ]
        return np.bincount(probes, minlength=len(self.sizes)).cumsum() / len(probes)

    def probes_for(self, target_recall: float, k: int) -> int:
        """Return the minimum number of probes whose measured recall is at least ``target_recall``."""
        return int(np.searchsorted(self.recall_by_probes(k), target_recall)) + 1

    def _learn_trunk(self, vectors_df: DataFrame) -> Router:
        sample_table = (
            vectors_df.orderBy(xxhash64(lit(self._seed), "vec_id"))
            .limit(self._sample_size)
            .toArrow()
        )
        sample = np.unique(_matrix(sample_table["embedding"], self.dimensions), axis=0)
        spark = vectors_df.sparkSession
        sample_bc = spark.sparkContext.broadcast(sample)

        def build_knn_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["id"].to_numpy()
                points = sample_bc.value
                src, dst, _ = find_nearest_neighbours(
                    points[ids], ids, points, np.arange(len(points)), _GRAPH_NEIGHBOURS
                )
                yield pa.record_batch({"src": ids[src], "dst": dst})

        graph = (
            spark.range(len(sample))
            .mapInArrow(build_knn_edges, "src bigint, dst bigint")
            .toArrow()
        )
        return learn_partitions(
            sample,
            graph["src"].to_numpy(),
            graph["dst"].to_numpy(),
            len(sample),
            self._seed,
        )

    def _learn_branches(
        self, assigned_df: DataFrame, num_regions: int, partition_rows: int
    ) -> list[Router]:
        """Train one router per region. The ``partition`` column of ``assigned_df`` holds each vector's region."""
        sizes = _counts(assigned_df, "partition", num_regions).tolist()
        dimensions = self.dimensions
        seed = self._seed

        def fit_branch(sample_table: pa.Table) -> pa.Table:
            region = sample_table["partition"][0].as_py()
            sample = np.unique(_matrix(sample_table["embedding"], dimensions), axis=0)
            ids = np.arange(len(sample))
            src, dst, _ = find_nearest_neighbours(
                sample, ids, sample, ids, _GRAPH_NEIGHBOURS
            )
            branch = learn_partitions(
                sample, src, dst, sizes[region] // partition_rows, seed
            )
            return pa.table(
                {
                    "region": [region],
                    "weights": [branch.weights.ravel()],
                    "bias": [branch.bias],
                }
            )

        size = _lookup_by_partition(sizes)
        is_sampled = pmod(xxhash64(lit(seed), "vec_id"), size) < self._sample_size
        samples_df = assigned_df.where(
            (size >= 2 * partition_rows) & is_sampled
        ).repartition(num_regions, "partition")
        branch_params = (
            samples_df.groupBy("partition")
            .applyInArrow(fit_branch, _BRANCH_SCHEMA)
            .toArrow()
            .to_pandas()
        )
        branches = [Router.undivided(dimensions)] * num_regions
        for region, weights, bias in branch_params.itertuples(index=False):
            branches[region] = Router(weights.reshape(dimensions, -1), bias)
        return branches

    def _placed(self, vectors_df: DataFrame, router: Broadcast) -> DataFrame:
        dimensions = self.dimensions

        def predict_partition(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                router.value.most_probable(_matrix(embeddings, dimensions)), pa.int32()
            )

        return vectors_df.withColumn(
            "partition",
            pushdown_barrier(arrow_udf(predict_partition, "int")("embedding")),
        )

    def _search(self, queries_df: DataFrame, k: int, probes: int) -> DataFrame:
        router = self._router
        sizes = self.sizes
        dimensions = self.dimensions

        def select_partitions(ranking: np.ndarray) -> pa.Array:
            preceding_rows = sizes[ranking].cumsum(axis=1) - sizes[ranking]
            probed = (np.arange(len(sizes)) < probes) | (preceding_rows <= k)
            return pa.ListArray.from_arrays(
                np.append(0, probed.sum(axis=1).cumsum()),
                ranking[probed].astype(np.int32),
            )

        def route(embeddings: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(
                    map(
                        select_partitions,
                        router.value.rankings(_matrix(embeddings, dimensions)),
                    )
                )
            )

        def rerank(queries: pa.Table, vectors: pa.Table) -> pa.Table:
            query_idx = vec_idx = np.zeros(0, np.int64)
            distances = np.zeros(0)
            if len(queries) and len(vectors):
                query_idx, vec_idx, distances = find_nearest_neighbours(
                    *_unpack(queries, dimensions), *_unpack(vectors, dimensions), k
                )
            return pa.table(
                [
                    queries["vec_id"].take(query_idx),
                    vectors["vec_id"].take(vec_idx),
                    distances,
                ],
                _RESULT_COLUMNS,
            )

        routes = arrow_udf(route, "array<int>")("embedding")
        routed_df = checkpoint(
            queries_df.select("vec_id", "embedding", routes.alias("route"))
        )
        queries = routed_df.select(
            "vec_id", "embedding", explode("route").alias("partition")
        )
        query_blocks = self._blocks(_counts(queries, "partition", len(sizes)))
        vector_blocks = self._blocks(sizes)
        tile_keys = ["partition", "query_block", "vector_block"]
        queries = _replicate_to_tiles(
            queries, "query_block", query_blocks, "vector_block", vector_blocks
        ).groupBy(*tile_keys)
        vectors = _replicate_to_tiles(
            self.vectors, "vector_block", vector_blocks, "query_block", query_blocks
        ).groupBy(*tile_keys)
        return _top_k_per_query(
            queries.cogroup(vectors).applyInArrow(rerank, _RESULT_SCHEMA), k
        )

    def _blocks(self, rows_by_partition: np.ndarray) -> Column:
        return _lookup_by_partition(
            math.ceil(rows / self._block_rows) for rows in rows_by_partition
        )


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    """Keep each query's ``k`` nearest candidates and add ``rank``. Spark applies the limit before the shuffle too."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates_df.withColumn("rank", rank).where(col("rank") <= k)


def _counts(rows: DataFrame, column: str, num_values: int) -> np.ndarray:
    """Return the row count for each value of ``column`` in ``range(num_values)``."""
    counts = dict(rows.groupBy(column).count().collect())
    return np.array([counts.get(value, 0) for value in range(num_values)])


def _lookup_by_partition(values: Iterable[int]) -> Column:
    """Index ``values`` by each row's ``partition``. They are sent as one string literal to avoid per-item JVM calls."""
    return get(
        split(lit(" ".join(map(str, values))), " ").cast("array<bigint>"), "partition"
    )


def _replicate_to_tiles(
    rows: DataFrame,
    block_col: str,
    num_blocks: Column,
    other_col: str,
    num_other_blocks: Column,
) -> DataFrame:
    """Hash each row to a block within its partition and replicate it for every block on the other side of the join."""
    rows = rows.where(num_other_blocks > 0).withColumn(
        block_col, pmod(F.hash("vec_id"), num_blocks)
    )
    rows = rows.withColumn(other_col, explode(sequence(lit(0), num_other_blocks - 1)))
    return rows.select(*(col(name).alias(name) for name in rows.columns))


def _unpack(
    rows: pa.Table | pa.RecordBatch, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    return _matrix(rows["embedding"], dimensions), rows["vec_id"].to_numpy()


def _matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)
