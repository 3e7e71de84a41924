"""Approximate nearest-neighbour token search for a dictionary that is too large to broadcast.

The dictionary is partitioned once by assigning each token to the nearest of a few hundred
centroids. Each prediction first probes its nearest clusters, then every other cluster that is
likely to contain a better match. Pruning uses the same bound as the broadcast dictionary search.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqforge.model.candidates import (
    CandidateIndex,
    ClusteredCandidateIndex,
    cosine_upper_bounds,
    l2_normalize,
    compute_cluster_extent,
)
from seqforge.model.example_set import Batch, ExampleSet
from seqforge.model.network import Network
from seqforge.operators.dictionary import build_vector_matrix
from seqforge.sources.workspace import materialize

DEFAULT_NUM_PROBES = 16
# Maximum size of the vector sample used to fit centroids. All tokens are still indexed.
CENTROID_SAMPLE_BYTES = 32 * 1024 * 1024
_TILE_BYTES = 128 * 1024 * 1024


def search_nearest_clusters(
    examples: ExampleSet,
    network: Network,
    keys: Sequence[str],
    num_probes: int = DEFAULT_NUM_PROBES,
) -> DataFrame:
    """Return `keys`, the best `token` and its `similarity` per example and searched cluster."""
    spark = examples.rows.sparkSession
    width = examples.shape.width
    output_schema = examples.output_schema("token bigint, similarity double", keys)
    entries = examples.dictionary.entries.where(
        F.exists("embedding", lambda value: value != 0)
    )
    entries = entries.select("token", "embedding")
    shuffled = entries.orderBy(F.xxhash64("token"))
    sample = shuffled.limit(CENTROID_SAMPLE_BYTES // (8 * width)).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], output_schema)
    centroids = ClusteredCandidateIndex.of(**build_vector_matrix(sample, width)).centres

    @F.arrow_udf("bigint")
    def assign_cluster(vectors: pa.Array) -> pa.Array:
        return pa.array((_list_array_to_matrix(vectors) @ centroids.T).argmax(1))

    def compute_extent(cluster: pa.Table) -> pa.Table:
        cluster_id = cluster["cluster"][0].as_py()
        unit_vectors = l2_normalize(build_vector_matrix(cluster, width)["vectors"])
        return pa.table(
            {
                "cluster": [cluster_id],
                "extent": [
                    list(compute_cluster_extent(unit_vectors, centroids[cluster_id]))
                ],
            }
        )

    index_df = materialize(
        entries.withColumn("cluster", assign_cluster("embedding")), "token-index"
    )
    extents_df = index_df.groupBy("cluster").applyInArrow(
        compute_extent, "cluster bigint, extent array<double>"
    )
    cluster_ids, extents = map(np.array, zip(*sorted(extents_df.collect())))
    projection_ranges = extents.T[:2]
    estimated_radii = extents.T[3]

    def route_queries(batch: Batch) -> list[np.ndarray]:
        queries = l2_normalize(network.predict(batch.features))
        return [
            queries,
            cluster_ids[
                np.argsort(-queries @ centroids[cluster_ids].T, axis=1)[:, :num_probes]
            ],
        ]

    @F.arrow_udf("array<bigint>")
    def select_extra_clusters(
        queries: pa.Array, probed_clusters: pa.Array, best_similarity: pa.Array
    ) -> pa.Array:
        bounds = cosine_upper_bounds(
            centroids[cluster_ids] @ _list_array_to_matrix(queries).T,
            projection_ranges,
            estimated_radii,
        )
        probe_mask = (bounds > best_similarity.to_numpy()).T
        np.put_along_axis(
            probe_mask,
            np.searchsorted(cluster_ids, _list_array_to_matrix(probed_clusters)),
            False,
            axis=1,
        )
        offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, cluster_ids[probe_mask.nonzero()[1]])

    routes = examples.derive(
        route_queries, "query array<double>, clusters array<bigint>", keys
    )
    routes = materialize(routes, "routes")
    initial_matches = materialize(
        _search_routed_queries(routes, index_df, keys, width, output_schema),
        "probed-tokens",
    )
    routes_with_best = routes.join(
        initial_matches.groupBy(*keys).agg(F.max("similarity").alias("best")),
        list(keys),
    )
    extra_routes = routes_with_best.withColumn(
        "clusters", select_extra_clusters("query", "clusters", "best")
    )
    extra_routes = materialize(extra_routes, "further-routes")
    return initial_matches.union(
        _search_routed_queries(extra_routes, index_df, keys, width, output_schema)
    )


def _search_routed_queries(
    routes: DataFrame,
    index_df: DataFrame,
    keys: Sequence[str],
    width: int,
    output_schema: StructType,
) -> DataFrame:
    """Return the most similar token for each `query` in `routes`, in each of its `clusters`."""
    exploded_routes = routes.withColumn("cluster", F.explode("clusters"))
    # Salt a hot cluster's queries into tiles. The broadcast table has only one row per centroid.
    num_tiles = (
        F.ceil(F.count("*") * 8 * width / _TILE_BYTES).cast("int").alias("tiles")
    )
    tile_counts = F.broadcast(
        materialize(exploded_routes.groupBy("cluster").agg(num_tiles), "cluster-tiles")
    )
    salted_queries = exploded_routes.join(tile_counts, "cluster").withColumn(
        "tile", F.pmod(F.hash(*keys), "tiles")
    )
    tile_ids = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    replicated_index = index_df.join(tile_counts, "cluster").withColumn(
        "tile", tile_ids
    )
    arrow_schema = to_arrow_schema(output_schema)

    def search_tile(tile: pa.Table, cluster: pa.Table) -> pa.Table:
        candidates = CandidateIndex.of(**build_vector_matrix(cluster, width))
        best_indices, similarities = candidates.best(
            _list_array_to_matrix(tile["query"].combine_chunks()), 1
        )
        columns = [
            *map(tile.column, keys),
            candidates.tokens[best_indices[:, 0]],
            similarities[:, 0],
        ]
        return pa.table(columns, arrow_schema.names).cast(arrow_schema)

    grouped_queries = salted_queries.select("cluster", "tile", *keys, "query").groupBy(
        "cluster", "tile"
    )
    return grouped_queries.cogroup(
        replicated_index.groupBy("cluster", "tile")
    ).applyInArrow(search_tile, output_schema)


def _list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
