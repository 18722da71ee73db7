"""Approximate nearest neighbour search over inverted lists with adaptive dimension sampling (Gao and Long, 2023).

Vectors are randomly rotated and stored per inverted list in blocks of dimensions. After rotation, the partial distance
over the first dimensions estimates the full distance, so a hypothesis test can prune a candidate long before the last
block. The remaining candidates are re-ranked by exact distance on the original vectors.

Small query sets are broadcast, and the index is scanned without a shuffle. Otherwise query blocks are joined to list
segments, both of bounded size, and each list is replicated only once per block of queries that probe it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    exists,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    to_lists,
    to_structs,
)
from tillroll.llm.frames import bounded_sample, deduplicate_by_id, store

_SEGMENT_VALUES = 1 << 17
_DIMS_PER_BLOCK = 16
_LANE_SEGMENTS = 32
_QUERY_BLOCK_VALUES = 1 << 19
_BROADCAST_VALUES = 1 << 21
_CALIBRATION_QUERIES = 200
_MAX_MATRIX_CELLS = 1 << 21
_QUERY_FIELDS = ("vec_id", "vector", "radius")

# A DataFrame with one segment per row, and a function that returns the queries probing a given row.
_Tiles = tuple[DataFrame, Callable[[pa.StructScalar], pa.StructArray]]


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return vec_id and `vector` for the valid rows of vec_id and embedding; other columns are ignored.

    Drops rows with a null id and vectors that are null, empty, all zeros, or contain a null or non-finite value.
    The remaining rows are deduplicated by id, keeping the greatest vector.
    """
    vectors = rows.selectExpr(
        "cast(vec_id AS long) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    all_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & all_finite
        & exists("vector", lambda value: value != 0)
    )
    return deduplicate_by_id(vectors.filter(is_valid), "vec_id", "vector")


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index: stored list segments, the rotation and centroids, and the probes per query.

    A long list is split into `lanes` of a few segments each, so that different tasks can scan them.
    """

    segments: DataFrame
    lanes: DataFrame
    geometry: Broadcast
    dimension: int
    lists: int
    probes: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        sample_size: int = 16_384,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index the vectors from `filter_valid_vectors` that have the most common dimension.

        Centroids are fitted on at most `sample_size` vectors. A holdout set is then searched by brute force against
        all vectors, and the probe count is set to cover the fraction `recall` of its true k nearest neighbours.
        The holdout is excluded from the fit, because a training vector needs fewer probes than an unseen one.
        """
        length_counts = vectors.groupBy(size("vector").alias("length")).count()
        dimension, n_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = vectors.filter(size("vector") == dimension)
        sample = bounded_sample(
            vectors, "vec_id", sample_size + _CALIBRATION_QUERIES, n_vectors
        ).toArrow()
        n_train = min(
            sample_size, max(len(sample) - _CALIBRATION_QUERIES, len(sample) // 2)
        )
        train_points = _to_matrix(sample["vector"], dimension)[:n_train]
        holdout = sample.slice(n_train)
        centroids = _fit_centroids(
            train_points, max(1, min(math.isqrt(n_vectors), len(train_points) // 8))
        )
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(dimension, dimension))
        )[0]
        geometry = vectors.sparkSession.sparkContext.broadcast((rotation, centroids))
        segments = store(_build_segments(vectors, geometry))
        lanes = store(segments.select("list", "lane").distinct())
        index = cls(
            segments, lanes, geometry, dimension, len(centroids), len(centroids)
        )
        if len(centroids) == 1:
            return index

        ground_truth = (
            index.search_exactly(vectors.sparkSession.createDataFrame(holdout), k)
            .select("probe")
            .toArrow()
        )
        return replace(
            index,
            probes=int(
                np.quantile(ground_truth["probe"].to_numpy(), recall, method="higher")
            )
            + 1,
        )

    def search(
        self, queries: DataFrame, k: int = 10, confidence: float = 2.1
    ) -> DataFrame:
        """Return each query's approximate top k: query_id, rank, vec_id and score (the exact Euclidean distance).

        Queries come from `filter_valid_vectors`; those of another dimension than the index return no rows. The vector
        with the query's own id is excluded, and ties go to the smaller vec_id. A higher `confidence` prunes later.

        The nearest lists are scanned first. The k-th distance found there becomes the pruning radius for the other
        lists. A query with fewer than k initial results falls back to scanning all lists.
        """
        queries = store(queries.filter(size("vector") == self.dimension))
        count = queries.count()
        n_initial = -(-self.probes // 16)
        initial = self._scan(
            queries.withColumn("radius", lit(math.inf)),
            0,
            lit(n_initial),
            k,
            confidence,
            count,
        )
        initial = store(_select_top_k(initial, k))
        radii = initial.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS radius"
        )
        queries_with_radius = queries.join(radii, "vec_id", "left").fillna(
            math.inf, ["radius"]
        )
        probes = when(col("radius") < math.inf, self.probes).otherwise(self.lists)
        candidates = self._scan(
            queries_with_radius, n_initial, probes, k, confidence, count
        )
        return _select_top_k(candidates.unionByName(initial.drop("rank")), k).drop(
            "probe"
        )

    def search_exactly(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Run a brute-force `search`; `probe` is the number of lists nearer to the query than the neighbour's list."""
        queries = queries.filter(size("vector") == self.dimension).withColumn(
            "radius", lit(math.inf)
        )
        return _select_top_k(
            self._scan(queries, 0, lit(self.lists), k, 0.0, queries.count()), k
        )

    def _scan(
        self,
        queries: DataFrame,
        skip: int,
        probes: Column,
        k: int,
        confidence: float,
        count: int,
    ) -> DataFrame:
        """Scan the `probes` nearest lists for each of the `count` queries, skipping the first `skip` lists."""
        geometry = self.geometry
        routed = queries.select(
            *_QUERY_FIELDS, _nearest_lists(geometry, probes).alias("lists")
        )
        can_broadcast = count * (self.dimension + self.lists) <= _BROADCAST_VALUES
        tiles, get_queries = (
            self._tiles_in_place(routed, skip)
            if can_broadcast
            else self._shuffled_tiles(routed, skip)
        )

        def scan_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in (tile for batch in batches for tile in batch.to_struct_array()):
                if tile_queries := get_queries(tile):
                    for rows in _chunk_points(
                        np.arange(len(tile_queries)), 2 * len(tile["ids"])
                    ):
                        yield _scan_segment(
                            tile,
                            tile_queries.take(rows),
                            geometry.value[0],
                            k,
                            confidence,
                        )

        return tiles.mapInArrow(
            scan_tiles, "query_id long, vec_id long, score double, probe int"
        )

    def _tiles_in_place(self, routed: DataFrame, skip: int) -> _Tiles:
        """Broadcast the queries and return the stored segments with a lookup for the queries that probe each."""
        table = routed.toArrow()
        lists, offsets = from_lists(table["lists"])
        probes = concat_ranges(0, np.diff(offsets))
        selected = np.flatnonzero(probes >= skip)
        assignments = np.array(
            [lists, offsets_to_row_indices(offsets), probes], np.int32
        ).take(selected[lists[selected].argsort()], axis=1)
        fields = {name: table[name].combine_chunks() for name in _QUERY_FIELDS}
        broadcast_queries = routed.sparkSession.sparkContext.broadcast(
            (fields, *assignments)
        )

        def get_queries(segment: pa.StructScalar) -> pa.StructArray:
            (columns, list_ids, rows, ranks), list_id = (
                broadcast_queries.value,
                segment["list"].as_py(),
            )
            span = slice(*np.searchsorted(list_ids, np.int32([list_id, list_id + 1])))
            return to_structs(
                **{name: column.take(rows[span]) for name, column in columns.items()},
                probe=ranks[span],
            )

        return self.segments, get_queries

    def _shuffled_tiles(self, routed: DataFrame, skip: int) -> _Tiles:
        """Group each list's queries into blocks and join every block to the segments in each of the list's lanes."""
        assignments = store(routed).select(
            *_QUERY_FIELDS, posexplode("lists").alias("probe", "list")
        )
        assignments = assignments.filter(col("probe") >= skip)
        n_blocks = ceil(F.count("*") * self.dimension / _QUERY_BLOCK_VALUES).alias(
            "n_blocks"
        )
        # Safe to broadcast: one row per list, and there are fewer lists than sampled vectors.
        block_counts = broadcast(assignments.groupBy("list").agg(n_blocks))
        query_blocks = (
            assignments.join(block_counts, "list")
            .join(self.lanes, "list")
            .groupBy(
                "list", "lane", pmod(xxhash64("vec_id"), "n_blocks").alias("block")
            )
            .agg(collect_list(struct(*_QUERY_FIELDS, "probe")).alias("queries"))
        )
        replicas = self.segments.join(block_counts, "list").withColumn(
            "block", expr("explode(sequence(0, n_blocks - 1))")
        )
        return (
            replicas.join(query_blocks, ["list", "lane", "block"]),
            lambda tile: tile["queries"].values,
        )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "probe"
    ).filter(col("rank") <= k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return from_lists(vectors)[0].reshape(-1, dimension)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )


def _chunk_points(points: np.ndarray, cells_per_point: int) -> list[np.ndarray]:
    return np.array_split(
        points, 1 + len(points) * cells_per_point // _MAX_MATRIX_CELLS
    )


def _fit_centroids(
    points: np.ndarray, n_clusters: int, iterations: int = 10
) -> np.ndarray:
    centroids = (
        points[:n_clusters].copy() if len(points) else np.zeros((1, points.shape[1]))
    )
    for _ in range(iterations):
        distances = (
            _squared_distances(chunk, centroids)
            for chunk in _chunk_points(points, n_clusters)
        )
        labels = np.concatenate([chunk.argmin(axis=1) for chunk in distances])
        sizes = np.bincount(labels, minlength=n_clusters)
        sums = row_sums(
            points[np.argsort(labels, kind="stable")], lengths_to_offsets(sizes)
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return np.unique(centroids, axis=0)


def _nearest_lists(geometry: Broadcast, n_lists: Column) -> Column:
    @arrow_udf("array<int>")
    def find_nearest(vectors: pa.Array, counts: pa.Array) -> pa.Array:
        centroids = geometry.value[1]
        points = _to_matrix(vectors, centroids.shape[1])
        counts = counts.to_numpy()
        list_ids = []
        for rows in _chunk_points(np.arange(len(points)), len(centroids)):
            order = np.argsort(_squared_distances(points[rows], centroids), axis=1)
            list_ids.append(order[np.arange(len(centroids)) < counts[rows, None]])
        return to_lists(
            np.concatenate(list_ids).astype(np.int32), lengths_to_offsets(counts)
        )

    return find_nearest("vector", n_lists)


def _build_segments(vectors: DataFrame, geometry: Broadcast) -> DataFrame:
    """Build rows of list, lane, ids, rotated blocks and original vectors. Range partitioning splits oversized lists."""

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = geometry.value[0]
        segment_size = int(np.clip(_SEGMENT_VALUES // len(rotation), 1, 2048))
        lane = n_segments = 0
        for batch in batches:
            offsets = run_offsets(
                batch["list"].to_numpy(), np.arange(len(batch)) // segment_size
            )
            for start, length in zip(offsets, np.diff(offsets)):
                rows = batch.slice(start, length)
                if n_segments % _LANE_SEGMENTS == 0:
                    lane = rows["vec_id"][0].as_py()
                n_segments += 1
                points = _to_matrix(rows["vector"], len(rotation))
                blocks = np.hsplit(
                    points @ rotation,
                    range(_DIMS_PER_BLOCK, len(rotation), _DIMS_PER_BLOCK),
                )
                yield pa.record_batch(
                    {
                        "list": rows["list"][:1],
                        "lane": [lane],
                        "ids": [rows["vec_id"].to_numpy()],
                        "blocks": [[block.tobytes() for block in blocks]],
                        "originals": [points.tobytes()],
                    }
                )

    assigned = vectors.withColumn("list", _nearest_lists(geometry, lit(1))[0])
    assigned = assigned.repartitionByRange("list", "vec_id").sortWithinPartitions(
        "list", "vec_id"
    )
    return assigned.mapInArrow(
        pack_segments,
        "list int, lane long, ids array<long>, blocks array<binary>, originals binary",
    )


def adaptive_scan(
    queries: np.ndarray,
    blocks: list[np.ndarray],
    squared_radii: np.ndarray,
    confidence: float,
) -> np.ndarray:
    """Return squared distances between rotated queries and candidates, with infinity for pruned pairs.

    After d of D dimensions, a pair is pruned if its partial distance, scaled by D / d, exceeds the radius by more than
    the factor 1 + confidence / sqrt(d). While many pairs remain, a full matrix product is cheaper than indexing them.
    """
    sq_distances = np.zeros((len(queries), len(blocks[0])))
    dims_scanned, dimension = 0, queries.shape[1]
    for block in blocks:
        columns = queries[:, dims_scanned : dims_scanned + block.shape[1]]
        active = sq_distances < np.inf
        if np.count_nonzero(active) * _DIMS_PER_BLOCK > active.size:
            sq_distances += _squared_distances(columns, block)
        else:
            rows, candidates = np.nonzero(active)
            sq_distances[rows, candidates] += np.square(
                columns[rows] - block[candidates]
            ).sum(axis=1)
        dims_scanned += block.shape[1]
        threshold_ratio = min(
            1.0,
            dims_scanned / dimension * (1 + confidence / math.sqrt(dims_scanned)) ** 2,
        )
        sq_distances[sq_distances > threshold_ratio * squared_radii[:, None]] = np.inf
    return sq_distances


def _scan_segment(
    segment: pa.StructScalar,
    queries: pa.StructArray,
    rotation: np.ndarray,
    k: int,
    confidence: float,
) -> pa.RecordBatch:
    """Return up to k nearest neighbours in the segment for each query, limited to the query's radius."""
    query_ids, vectors, radii, probes = queries.flatten()
    ids = segment["ids"].values.to_numpy()
    points = _to_matrix(vectors, len(rotation))
    blocks = [
        np.frombuffer(block.as_py()).reshape(len(ids), -1)
        for block in segment["blocks"].values
    ]
    originals = np.frombuffer(segment["originals"].as_py()).reshape(len(ids), -1)

    # The tolerance exceeds any rounding error, so that only exact distances decide ties.
    tol = 1e-9 * np.square(points).sum(axis=1)
    sq_distances = adaptive_scan(
        points @ rotation,
        blocks,
        np.square(radii.to_numpy()) * (1 + 1e-9) + tol,
        confidence,
    )
    sq_distances[query_ids.to_numpy()[:, None] == ids] = np.inf
    kth = min(k, len(ids)) - 1
    thresholds = np.partition(sq_distances, kth, axis=1)[:, kth] * (1 + 1e-9) + tol
    rows, candidates = np.nonzero(
        (sq_distances <= thresholds[:, None]) & (sq_distances < np.inf)
    )

    diffs = (
        points[rows[chunk]] - originals[candidates[chunk]]
        for chunk in _chunk_points(np.arange(len(rows)), len(rotation))
    )
    scores = np.concatenate([np.linalg.norm(diff, axis=1) for diff in diffs])
    best = np.lexsort((ids[candidates], scores, rows))[
        concat_ranges(0, np.bincount(rows)) < k
    ]
    rows, candidates = rows[best], candidates[best]
    return pa.record_batch(
        {
            "query_id": query_ids.take(rows),
            "vec_id": ids[candidates],
            "score": scores[best],
            "probe": probes.take(rows),
        }
    )
