"""Near-duplicate embedding detection using NN-descent.

Each vector keeps a list of its nearest known neighbours. The lists are initialized from the leaves
of random projection trees, and each round compares a vector with the neighbours of some of its
neighbours. A link is an edge whose cosine similarity meets the threshold. A list that fills up with
links doubles in capacity, so it can hold a cluster of any size. After each round, an audit
estimates recall against a brute-force search for a sample of vectors.
See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadquay.errors import LoadError
from loadquay.llm.batches import limit_arrow_batch_size, map_batches
from loadquay.operators.components import connected_components
from loadquay.operators.skew import balanced_join
from loadquay.scratch import Workspace

_EDGE_SCHEMA = "node long, other long, cosine double"
_CODE_BITS = 48
# Target upper bound on the fraction of links at the threshold that one set of trees misses.
_TREE_MISS_RATE = 0.05
# The search has converged once a round adds no more than this fraction of the links.
_CONVERGENCE_THRESHOLD = 0.01


class RecallError(LoadError):
    """Raised when the estimated recall is still below ``min_recall`` after the last round."""


@dataclass(frozen=True)
class DescentConfig:
    """Tuning parameters for NN-descent.

    ``neighbours`` is the initial capacity of a neighbour list, and each round expands ``pivots`` of
    its entries. Recall is estimated by searching all rows for ``audit_size`` sampled vectors, which
    are the only vectors collected to the driver.
    """

    neighbours: int = 8
    pivots: int = 2
    leaf_size: int = 256
    audit_size: int = 2_048
    min_recall: float = 0.95
    max_rounds: int = 12
    seed: int = 0


def deduplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    descent: DescentConfig = DescentConfig(),
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows found to have cosine similarity of at least ``threshold``.

    Each output row has ``vec_id``, ``n_links``, ``component_id`` (the minimum ``vec_id`` in its
    connected component), ``kept`` (whether it has that id) and the run's ``audited_recall``.
    Similarities are computed in double precision, so no link falls below the threshold. Identical
    vectors are collapsed into one node before the search.

    Null, empty and zero vectors have no links, nor do vectors with a null or non-finite element.
    Shorter vectors are zero-padded. Duplicate rows are linked to each other. A row with a null
    ``vec_id`` is linked as usual, but never supplies a ``component_id`` and is never kept. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    is_valid = """forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
                AND exists(embedding, x -> x != 0)"""
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", f"IF({is_valid}, embedding, NULL) AS vector"
    )
    with Workspace(embeddings.sparkSession) as workspace:
        nodes = workspace.store(
            vectors.filter("vector IS NOT NULL")
            .groupBy("vector")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        search = _NeighbourSearch(nodes.select("node", "vector"), threshold, descent)
        links, recall = search.run(workspace)
        labelled = _assign_components(vectors, nodes, links, workspace)
        return workspace.result(labelled.withColumn("audited_recall", F.lit(recall)))


class _NeighbourSearch:
    """NN-descent search over distinct ``(node, vector)`` rows."""

    def __init__(
        self, vectors: DataFrame, threshold: float, descent: DescentConfig
    ) -> None:
        self.vectors = vectors
        self.threshold = threshold
        self.descent = descent
        self.count, self.width = vectors.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        self.is_link = F.col("cosine") >= threshold

    def run(self, workspace: Workspace) -> tuple[DataFrame, float]:
        """Return the links as ``(node, other)`` in both directions, and their estimated recall."""
        ground_truth = workspace.store(self._true_link_counts())
        graph = workspace.store(self._best_neighbours(self._leaf_offers(0)))
        n_links, recall = self._audit(graph, ground_truth)
        for round_number in range(1, self.descent.max_rounds + 1):
            candidates = graph.unionByName(
                self._offers_of_neighbours(graph, round_number)
            )
            if round_number > 1 and recall < self.descent.min_recall:
                candidates = candidates.unionByName(self._leaf_offers(round_number))
            refined = workspace.store(self._best_neighbours(candidates))
            workspace.release(graph)
            graph, prev_n_links = refined, n_links
            n_links, recall = self._audit(graph, ground_truth)
            if (
                recall >= self.descent.min_recall
                and n_links - prev_n_links <= _CONVERGENCE_THRESHOLD * n_links
            ):
                break
        if recall < self.descent.min_recall:
            raise RecallError(
                f"recall is {recall:.3f} after {self.descent.max_rounds} rounds"
            )
        return graph.filter(self.is_link).select("node", "other"), recall

    def _leaf_offers(self, round_number: int) -> DataFrame:
        """Sort vectors by random hyperplane hash and find candidate edges in leaf-sized blocks."""
        threshold = self.threshold
        n_dims = self.width
        descent = self.descent
        depth = 1 + math.log2(max(self.count / descent.leaf_size, 1))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** depth
        n_trees = math.ceil(math.log(_TREE_MISS_RATE) / math.log1p(-collision_prob))
        rng = np.random.default_rng([descent.seed, round_number])
        hyperplanes = rng.normal(size=(n_trees, n_dims, _CODE_BITS))

        def hash_vectors(batch: pa.RecordBatch) -> dict:
            bits = _normalize_vectors(batch["vector"], n_dims) @ hyperplanes > 0
            codes = (
                bits @ (1 << np.arange(_CODE_BITS))
                | np.arange(n_trees)[:, None] << _CODE_BITS
            )
            copies = batch.take(np.tile(np.arange(len(batch)), n_trees))
            return {
                "node": copies["node"],
                "vector": copies["vector"],
                "code": codes.ravel(),
            }

        def score_leaf_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), descent.leaf_size):
                    leaf = batch.slice(start, descent.leaf_size)
                    nodes = leaf["node"].to_numpy()
                    normalized = _normalize_vectors(leaf["vector"], n_dims)
                    cosines = np.where(
                        nodes[:, None] == nodes, -np.inf, normalized @ normalized.T
                    )
                    cutoff = np.sort(cosines)[
                        :, -min(descent.neighbours, len(leaf)), None
                    ]
                    i, j = np.nonzero(
                        (cosines >= np.minimum(cutoff, threshold)) & (cosines > -2)
                    )
                    yield pa.record_batch(
                        {"node": nodes[i], "other": nodes[j], "cosine": cosines[i, j]}
                    )

        hashed = map_batches(
            self.vectors, hash_vectors, f"{self.vectors.schema.toDDL()}, code long"
        )
        ordered = hashed.repartitionByRange("code", "node").sortWithinPartitions(
            "code", "node"
        )
        return ordered.mapInArrow(score_leaf_pairs, _EDGE_SCHEMA)

    def _offers_of_neighbours(self, graph: DataFrame, round_number: int) -> DataFrame:
        """Score each node against its pivots' neighbours, excluding its own known neighbours.

        Linked neighbours are preferred as pivots.
        """
        n_dims = self.width
        sort_key = F.struct(
            ~self.is_link, F.xxhash64("node", "other", F.lit(round_number)), "other"
        )
        sorted_neighbours = F.sort_array(F.collect_list(sort_key))["other"]
        adjacency = graph.groupBy("node").agg(sorted_neighbours.alias("known"))
        candidates = (
            adjacency.selectExpr(
                "node", f"explode(slice(known, 1, {self.descent.pivots})) AS pivot"
            )
            .join(adjacency.toDF("pivot", "reached"), "pivot")
            .groupBy("node")
            .agg(F.flatten(F.collect_list("reached")).alias("reached"))
            .join(adjacency, "node")
            .join(self.vectors, "node")
            .selectExpr(
                "node", "vector", "explode(array_except(reached, known)) AS other"
            )
            .filter("other != node")
            .join(self.vectors.toDF("other", "other_vector"), "other")
        )

        def score_pairs(batch: pa.RecordBatch) -> dict:
            normalized = [
                _normalize_vectors(batch[name], n_dims)
                for name in ("vector", "other_vector")
            ]
            return {
                "node": pa.concat_arrays([batch["node"], batch["other"]]),
                "other": pa.concat_arrays([batch["other"], batch["node"]]),
                "cosine": np.tile(np.einsum("ij,ij->i", *normalized), 2),
            }

        return map_batches(candidates, score_pairs, _EDGE_SCHEMA)

    def _best_neighbours(self, candidates: DataFrame) -> DataFrame:
        """Keep each node's top k candidates, doubling k until it exceeds the node's link count."""
        node_window = Window.partitionBy("node")
        base_capacity = self.descent.neighbours
        n_links = F.count_if(self.is_link).over(node_window)
        doublings = F.greatest(F.ceil(F.log2((n_links + 1) / base_capacity)), F.lit(0))
        rank = F.row_number().over(node_window.orderBy(F.desc("cosine"), "other"))
        return (
            candidates.repartition("node")
            .groupBy("node", "other")
            .agg(F.max("cosine").alias("cosine"))
            .withColumn("fits", rank <= base_capacity * F.pow(2, doublings))
            .filter("fits")
            .drop("fits")
        )

    def _true_link_counts(self) -> DataFrame:
        """Compute ground-truth link counts for sampled nodes by blockwise brute-force search."""
        threshold = self.threshold
        n_dims = self.width
        block_size = self.descent.leaf_size
        sample_hash = F.xxhash64("vector", F.lit(self.descent.seed))
        # Downsample first, or every task would send a full sample to the single merge task.
        sample_modulus = max(self.count // (2 * self.descent.audit_size), 1)
        downsampled = self.vectors.filter(sample_hash % sample_modulus == 0).orderBy(
            sample_hash
        )
        sample = downsampled.limit(self.descent.audit_size).toArrow()
        query_ids = sample["node"].to_numpy()
        queries = _normalize_vectors(sample["vector"].combine_chunks(), n_dims)

        def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(query_ids), np.int64)
            for batch in batches:
                for start in range(0, len(batch), block_size):
                    block = batch.slice(start, block_size)
                    is_near = (
                        queries @ _normalize_vectors(block["vector"], n_dims).T
                        >= threshold
                    )
                    counts += (
                        is_near & (query_ids[:, None] != block["node"].to_numpy())
                    ).sum(axis=1)
            yield pa.record_batch(
                {"node": query_ids[counts > 0], "links": counts[counts > 0]}
            )

        limit_arrow_batch_size(self.vectors.sparkSession)
        partial_counts = self.vectors.mapInArrow(count_links, "node long, links long")
        return partial_counts.groupBy("node").agg(F.sum("links").alias("true_links"))

    def _audit(self, graph: DataFrame, ground_truth: DataFrame) -> tuple[int, float]:
        """Return the link count and the lower of the sample's micro- and macro-averaged recall."""
        link_counts = (
            graph.filter(self.is_link).groupBy("node").agg(F.count("*").alias("found"))
        )
        micro_recall = "sum(IF(true_links > 0, found, 0)) / sum(true_links)"
        recall = f"coalesce(least({micro_recall}, avg(found / true_links)), 1)"
        joined = link_counts.join(ground_truth, "node", "full").fillna(0, "found")
        return tuple(joined.selectExpr("coalesce(sum(found), 0)", recall).first())


def _normalize_vectors(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    # Rescale first to avoid overflow or underflow when squaring very large or small elements.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _assign_components(
    vectors: DataFrame, nodes: DataFrame, links: DataFrame, workspace: Workspace
) -> DataFrame:
    components = connected_components(links.toDF("a", "b"))
    degrees = (
        balanced_join(links, nodes.selectExpr("node AS other", "copies"), ["other"])
        .groupBy("node")
        .agg(F.sum("copies").alias("links"))
    )
    linked = workspace.store(
        nodes.join(components, "node", "left")
        .join(degrees, "node", "left")
        .selectExpr(
            "vector",
            "first_id",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = balanced_join(linked, component_ids, ["component"]).select(
        "vector", "component_id", "n_links"
    )
    return balanced_join(vectors, labelled, ["vector"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(coalesce(component_id, vec_id) = vec_id, false) AS kept",
    )
