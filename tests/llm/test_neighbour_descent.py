"""Check NN-descent against a brute-force pairwise comparison."""

from dataclasses import replace

import numpy as np
import pytest

from loadquay.llm.neighbour_descent import (
    DescentConfig,
    RecallError,
    deduplicate_embeddings,
)
from loadquay.llm.plans import near_duplicate_embeddings
from tests.llm.support import connected_component_ids
from tests.support import assert_rows, make_dataframe, collect_rows, read_table_rows

SCHEMA = "vec_id bigint, embedding array<float>"
SMALL_LEAF_CONFIG = DescentConfig(neighbours=4, leaf_size=32)


def brute_force_clusters(vectors):
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return adjacency.sum(axis=1), connected_component_ids(
        range(len(unit_vectors)), list(zip(*np.nonzero(adjacency)))
    )


def make_synthetic_vectors():
    """Build random vectors, neighbours near the threshold, and a cluster far larger than a leaf."""
    normal = np.random.default_rng(1).normal
    random_vectors = normal(size=(900, 32))
    neighbours = random_vectors[:300] + 0.3 * normal(size=(300, 32))
    cluster = random_vectors[-1] + 0.08 * normal(size=(150, 32))
    return np.vstack([random_vectors, neighbours, cluster]).tolist()


def embeddings(spark, vectors):
    return make_dataframe(spark, SCHEMA, list(enumerate(vectors))).repartition(3)


def test_recall_and_neighbour_list_growth(spark):
    vectors = make_synthetic_vectors()
    degrees, components = brute_force_clusters(vectors)
    actual_df = deduplicate_embeddings(
        embeddings(spark, vectors), descent=SMALL_LEAF_CONFIG
    )
    vec_ids, n_links, component_ids, is_kept, audited_recall = map(
        np.array, zip(*sorted(collect_rows(actual_df)))
    )
    assert (n_links <= degrees).all() and (is_kept == (vec_ids == component_ids)).all()
    assert n_links[:300].sum() >= 0.9 * degrees[:300].sum() > 100
    assert n_links[-150:].min() >= 148
    assert np.mean(component_ids == components) > 0.98
    # The audit sample size exceeds the row count, so the audit measures the true recall.
    assert audited_recall[0] == pytest.approx(
        np.mean(n_links[degrees > 0] / degrees[degrees > 0]), 1e-3
    )


def test_failed_audit_raises_recall_error(spark):
    failing_config = replace(
        SMALL_LEAF_CONFIG, leaf_size=2, max_rounds=1, min_recall=1.0
    )
    with pytest.raises(RecallError):
        deduplicate_embeddings(
            embeddings(spark, make_synthetic_vectors()), descent=failing_config
        )


def test_duplicates_and_edge_case_rows(spark, large):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (4, [3.0]),
        (None, [1.0, 0.1]),
        (6, [1.0, -0.0]),
    ]
    rows += [(7, [0.0, 1e-30]), (8, [-1.0, 0.0]), *enumerate(invalid_vectors * 2, 10)]
    embeddings_df = make_dataframe(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS node", "2 AS vector", "3 AS kept"
    )
    expected = [(vec_id, 4, 4, vec_id == 4) for vec_id, _ in rows[:5]]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _ in rows[5:]]
    assert_rows(deduplicate_embeddings(embeddings_df).drop("audited_recall"), expected)


def test_empty_input(spark):
    assert_rows(deduplicate_embeddings(make_dataframe(spark, SCHEMA, [])), [])


def test_sample_embeddings_match_brute_force(spark, data_dir):
    rows = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(data_dir, "embeddings")
    )
    degrees, components = brute_force_clusters([vector for _, vector in rows])
    expected = [
        (vec_id, degree, rows[root_idx][0])
        for (vec_id, _), degree, root_idx in zip(rows, degrees, components)
    ]
    actual_df = near_duplicate_embeddings(spark, data_dir)
    assert_rows(actual_df.select("vec_id", "n_links", "component_id"), expected)
