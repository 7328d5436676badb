"""Exact Jaccard self-join on word shingles, using a token-group matrix.

Similar sets are assigned to groups of bounded size, and each group stores the union of its tokens
(here, shingles). A set's overlap with that union is an upper bound on its overlap with any member,
so a set is compared with the members only if the bound reaches the threshold. See Li, Yu
and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).

The bound is applied at two levels. The first treats the rest of the corpus as one group, which
prunes most sets. The remaining sets are grouped and checked against the groups containing one of
their rarest tokens. Every filter is a necessary condition, so there are no false negatives.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.llm.batches import map_batches, sum_segments, sanitize_text
from loadquay.llm.shingles import (
    compute_owner_keys,
    count_exclusive_shingles,
    set_id,
    build_shingle_sets,
)
from loadquay.operators.components import connected_components
from loadquay.operators.skew import balanced_join
from loadquay.scratch import Workspace

# Each set counts as at least this many tokens when sizing groups, which limits members per group.
_MIN_SET_WEIGHT = 512


def find_jaccard_components(
    docs_df: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    group_tokens: int = 65_536,
) -> DataFrame:
    """Link ``(doc_id, text)`` rows whose shingle sets have Jaccard similarity >= ``threshold``.

    Each output row has ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in its
    connected component) and ``n_links`` (the number of other rows linked to it directly).
    Identical sets are deduplicated before the join, and pairs are counted within blocks of two
    groups of about ``group_tokens`` tokens each, so pairs are never materialized as rows.

    Null or blank text has no shingles or links, and long text is not truncated. Duplicate rows link
    to each other. A row with a null ``doc_id`` links normally but never supplies a component id.
    Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = docs_df.select(F.col("doc_id").cast("long"), sanitize_text())
    texts_df = texts_df.withColumn("row_key", F.xxhash64("doc_id", "text"))
    with Workspace(docs_df.sparkSession) as workspace:
        profiles_df = workspace.store(_build_profiles(texts_df, shingle_words))
        total_shingles = profiles_df.agg(F.sum("n_shingles")).first()[0] or 0
        exclusive_counts_df = count_exclusive_shingles(
            texts_df, shingle_words, total_shingles
        )
        candidates_df = workspace.store(
            _prune_by_overlap_bound(profiles_df, exclusive_counts_df, min_similarity)
        )
        sets_df = workspace.store(
            _build_token_sets(texts_df, candidates_df, shingle_words)
        )
        frequencies_df = workspace.store(_count_shared_tokens(sets_df))
        ranked_df = workspace.store(
            _rank_tokens(sets_df, frequencies_df, candidates_df, min_similarity)
        )
        workspace.release(sets_df, frequencies_df)
        matrix_df = workspace.store(
            _build_token_group_matrix(
                ranked_df, workspace, min_similarity, group_tokens
            )
        )
        workspace.release(ranked_df)
        links_df = workspace.store(
            _verify_candidates(
                _find_candidate_queries(matrix_df, min_similarity),
                matrix_df,
                min_similarity,
            )
        )
        return workspace.result(_assign_components(profiles_df, links_df, workspace))


def _min_overlap_sql(min_similarity: Fraction, size_col: str = "n_shingles") -> str:
    """Return SQL for the minimum overlap a set of size ``size_col`` needs to match another set."""
    return f"(({size_col} * {min_similarity.numerator} + {min_similarity.denominator - 1}) DIV {min_similarity.denominator})"


def _build_profiles(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    def profile_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "set_id": [set_id(shingles) for shingles in shingle_sets],
            "owner": compute_owner_keys(shingle_sets),
            "n_shingles": [len(shingles) for shingles in shingle_sets],
        }

    schema = "doc_id long, row_key long, set_id binary, owner long, n_shingles long"
    return map_batches(texts_df, profile_batch, schema)


def _prune_by_overlap_bound(
    profiles_df: DataFrame, exclusive_counts_df: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return distinct sets whose overlap with the union of all others may reach the threshold."""
    return (
        profiles_df.filter("n_shingles > 0")
        .groupBy("owner", "set_id", "n_shingles")
        .agg(F.min("row_key").alias("row_key"), F.count("*").alias("copies"))
        .join(exclusive_counts_df, "owner", "left")
        .filter(
            f"n_shingles - coalesce(private, 0) >= {_min_overlap_sql(min_similarity)}"
        )
        .select("set_id", "row_key", "n_shingles", "copies")
    )


def _build_token_sets(
    texts_df: DataFrame, candidates_df: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        tokens = pa.array(shingle_sets, pa.list_(pa.int64()))
        return {
            "set_id": [set_id(shingles) for shingles in shingle_sets],
            "tokens": tokens,
        }

    candidate_texts_df = texts_df.join(candidates_df, "row_key", "semi").select("text")
    sets_df = map_batches(
        candidate_texts_df, shingle_batch, "set_id binary, tokens array<long>"
    )
    return sets_df.dropDuplicates(["set_id"])


def _count_shared_tokens(sets_df: DataFrame) -> DataFrame:
    tokens_df = sets_df.selectExpr("explode(tokens) AS token")
    return (
        tokens_df.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )


def _rank_tokens(
    sets_df: DataFrame,
    frequencies_df: DataFrame,
    candidates_df: DataFrame,
    min_similarity: Fraction,
) -> DataFrame:
    """Keep each set's shared tokens, rarest first, and add ``family``, a key for similar sets.

    The key is the minimum hash of a set's more frequent tokens, so it is stable under local edits.
    """
    median_frequency_sql = "ranked[size(ranked) DIV 2].holders"
    return (
        balanced_join(
            sets_df.selectExpr("set_id", "explode(tokens) AS token"),
            frequencies_df,
            ["token"],
            "inner",
        )
        .groupBy("set_id")
        .agg(F.expr("sort_array(collect_list(struct(holders, token))) AS ranked"))
        .join(candidates_df, "set_id")
        .filter(f"size(ranked) >= {_min_overlap_sql(min_similarity)}")
        .selectExpr(
            "set_id",
            "n_shingles",
            "copies",
            "ranked.token AS tokens",
            f"array_min(filter(ranked, t -> 2 * t.holders > {median_frequency_sql}).token) AS family",
            f"greatest(size(ranked), {_MIN_SET_WEIGHT}) AS weight",
        )
    )


def _build_token_group_matrix(
    ranked_df: DataFrame,
    workspace: Workspace,
    min_similarity: Fraction,
    group_tokens: int,
) -> DataFrame:
    """Return one row per group with its ``members``, ``token_union`` and ``rare_tokens``.

    Large families are hash-partitioned into multiple groups. Linked sets must share one of their
    rarest tokens (prefix filtering), so only those tokens are needed to find candidate groups.
    """
    large_families_df = workspace.store(
        ranked_df.groupBy("family")
        .agg(F.expr(f"ceil(sum(weight) / {group_tokens}) AS parts"))
        .filter("parts > 1")
    )
    prefix_sql = f"slice(m.tokens, 1, size(m.tokens) - {_min_overlap_sql(min_similarity, 'm.n_shingles')} + 1)"
    return (
        balanced_join(ranked_df, large_families_df, ["family"])
        .groupBy(
            F.expr(
                "xxhash64(family, pmod(xxhash64(set_id), coalesce(parts, 1))) AS group_id"
            )
        )
        .agg(
            F.expr(
                "collect_list(struct(set_id, n_shingles, copies, tokens)) AS members"
            )
        )
        .selectExpr(
            "group_id",
            "members",
            "array_distinct(flatten(members.tokens)) AS token_union",
            f"array_distinct(flatten(transform(members, m -> {prefix_sql}))) AS rare_tokens",
        )
    )


def _find_candidate_queries(
    matrix_df: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return ``(group_id, queries, own)``: sets from one group to verify against ``group_id``."""
    inverted_index_df = matrix_df.selectExpr(
        "explode(rare_tokens) AS token", "group_id"
    )
    group_pairs_df = (
        inverted_index_df.toDF("token", "query_group")
        .join(inverted_index_df, "token")
        .filter("query_group < group_id")
        .select("query_group", "group_id")
        .distinct()
    )

    def prune_queries(batch: pa.RecordBatch) -> dict:
        candidates = []
        for queries, token_union in zip(batch["queries"], batch["token_union"]):
            tokens, offsets, sizes = _unpack_sets(queries.values)
            overlaps = sum_segments(
                np.isin(tokens, token_union.values.to_numpy()), offsets
            )
            is_candidate = (
                overlaps * min_similarity.denominator
                >= sizes * min_similarity.numerator
            )
            candidates.append(queries.values.filter(is_candidate))
        candidate_offsets = np.cumsum([0, *map(len, candidates)], dtype=np.int32)
        queries = pa.ListArray.from_arrays(
            candidate_offsets, pa.concat_arrays(candidates)
        )
        return {"group_id": batch["group_id"], "queries": queries}

    intra_group_df = matrix_df.selectExpr("group_id", "members AS queries")
    unpruned_df = group_pairs_df.join(
        intra_group_df.toDF("query_group", "queries"), "query_group"
    ).join(matrix_df.select("group_id", "token_union"), "group_id")
    cross_group_df = map_batches(
        unpruned_df, prune_queries, intra_group_df.schema.toDDL()
    ).filter("size(queries) > 0")
    intra_group_df = intra_group_df.filter("size(queries) > 1")
    return cross_group_df.withColumn("own", F.lit(False)).unionByName(
        intra_group_df.withColumn("own", F.lit(True))
    )


def _verify_candidates(
    candidates_df: DataFrame, matrix_df: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Check exact similarity and return ``(set_id, hub, links)`` for each linked set in each block.

    ``hub`` represents the set's component within the block; ``links`` counts directly linked rows.
    """

    def verify_batch(batch: pa.RecordBatch) -> dict:
        columns = {"set_id": [], "hub": [], "links": []}
        for queries, members, is_same_group in zip(
            batch["queries"], batch["members"], batch["own"]
        ):
            queries, members = queries.values, members.values
            link_matrix = _compute_link_matrix(
                members if is_same_group.as_py() else queries, members, min_similarity
            )
            query_labels, member_labels = _find_block_representatives(link_matrix)
            if is_same_group.as_py():
                np.fill_diagonal(link_matrix, False)
                sides = [(members, member_labels, link_matrix, members)]
            else:
                sides = [(queries, query_labels, link_matrix, members)]
                sides.append((members, member_labels, link_matrix.T, queries))
            for sets, labels, adjacency, other_sets in sides:
                link_counts = adjacency @ other_sets.field("copies").to_numpy()
                columns["set_id"].append(sets.field("set_id").filter(link_counts > 0))
                columns["hub"].append(
                    members.field("set_id").take(labels[link_counts > 0])
                )
                columns["links"].append(pa.array(link_counts[link_counts > 0]))
        return {name: pa.concat_arrays(parts) for name, parts in columns.items()}

    blocks_df = candidates_df.join(matrix_df.select("group_id", "members"), "group_id")
    return map_batches(blocks_df, verify_batch, "set_id binary, hub binary, links long")


def _unpack_sets(sets: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened tokens, per-set offsets and original set sizes."""
    tokens = sets.field("tokens")
    offsets = tokens.offsets.to_numpy()
    return (
        tokens.flatten().to_numpy(),
        offsets - offsets[0],
        sets.field("n_shingles").to_numpy(),
    )


def _compute_link_matrix(
    queries: pa.StructArray, members: pa.StructArray, min_similarity: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking the query-member pairs that reach ``min_similarity``."""
    query_tokens, query_offsets, query_sizes = _unpack_sets(queries)
    member_tokens, member_offsets, member_sizes = _unpack_sets(members)
    tokens, codes = np.unique(
        np.concatenate([query_tokens, member_tokens]), return_inverse=True
    )
    *query_codes, member_codes = np.split(codes, query_offsets[1:])
    overlaps = np.empty((len(queries), len(members)), np.int64)
    token_mask = np.zeros(len(tokens), np.int32)
    for row, row_codes in zip(overlaps, query_codes):
        token_mask[row_codes] = 1
        row[:] = np.add.reduceat(
            token_mask.take(member_codes), member_offsets[:-1], dtype=np.int32
        )
        token_mask[row_codes] = 0
    union_sizes = query_sizes[:, None] + member_sizes - overlaps
    return (
        overlaps * min_similarity.denominator >= union_sizes * min_similarity.numerator
    )


def _find_block_representatives(
    link_matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Label each query and member with the lowest member index in its block-local component."""
    num_members = link_matrix.shape[1]
    member_labels = np.arange(num_members)
    while True:
        query_labels = np.where(link_matrix, member_labels, num_members).min(axis=1)
        new_labels = np.minimum(
            member_labels,
            np.where(link_matrix, query_labels[:, None], num_members).min(axis=0),
        )
        if (new_labels == member_labels).all():
            return query_labels, member_labels
        member_labels = new_labels[new_labels]


def _assign_components(
    profiles_df: DataFrame, links_df: DataFrame, workspace: Workspace
) -> DataFrame:
    components_df = connected_components(links_df.selectExpr("set_id AS a", "hub AS b"))
    linked_sets_df = workspace.store(
        profiles_df.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .join(
            links_df.groupBy("set_id").agg(F.sum("links").alias("links")),
            "set_id",
            "left",
        )
        .join(components_df.toDF("set_id", "component"), "set_id", "left")
        .selectExpr(
            "set_id",
            "first_id",
            "coalesce(component, set_id) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    component_ids_df = linked_sets_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments_df = balanced_join(
        linked_sets_df, component_ids_df, ["component"]
    ).select("set_id", "component_id", "n_links")
    return balanced_join(
        profiles_df.select("doc_id", "n_shingles", "set_id"), assignments_df, ["set_id"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
