"""The Jaccard join finds exactly the same edges as a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from loadquay.llm.jaccard_join import find_jaccard_components
from loadquay.llm.plans import near_duplicate_documents
from loadquay.llm.shingles import (
    compute_owner_keys,
    count_exclusive_shingles,
    build_shingle_sets,
)
from tests.llm.support import (
    make_documents,
    replace_random_words,
    connected_component_ids,
    edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows, collect_rows, read_table_rows


def get_shingles(text, width):
    words = words_of(text)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(rows, percent=80, width=5):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    edges = []
    for (left_idx, left), (right_idx, right) in combinations(
        enumerate(shingle_sets), 2
    ):
        if left and 100 * min(len(left), len(right)) >= percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                edges.append((left_idx, right_idx))
    degrees = Counter(node for edge in edges for node in edge)
    doc_ids = [doc_id for doc_id, _ in rows]
    components = connected_component_ids(doc_ids, edges)
    return [
        (doc_ids[i], len(shingle_sets[i]), components[i], degrees[i])
        for i in range(len(rows))
    ]


def make_mixed_corpus():
    """Build duplicates, near duplicates, a transitive chain, boilerplate and borderline pairs."""
    base = generate_text(1, 200)
    boilerplate = generate_text(2, 80)
    chain_words = generate_text(3, 400).split()
    texts = [base, base.upper(), base.replace(" ", "\n")]
    texts += [replace_random_words(base, seed, 1 + seed % 6) for seed in range(90)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 25)}" for seed in range(100, 160)
    ]
    texts += [generate_text(seed, 50) for seed in range(200, 230)]
    return list(enumerate(texts))


def test_mixed_corpus_with_edge_cases_matches_brute_force(spark):
    rows = make_mixed_corpus() + edge_case_rows()
    docs = make_documents(
        spark, rows, clashing=["set_id", "n_shingles", "row_key", "component_id"]
    )
    assert_rows(find_jaccard_components(docs), brute_force_clusters(rows))


def test_small_groups_and_custom_threshold_match_brute_force(spark, large):
    rows = make_mixed_corpus()
    actual_df = find_jaccard_components(
        make_documents(spark, rows), 0.55, shingle_words=3, group_tokens=2_000
    )
    assert_rows(actual_df, brute_force_clusters(rows, percent=55, width=3))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(300)]
    spans = [(0, 104), (0, 84), (150, 254), (150, 233)]
    rows = [
        (doc_id, " ".join(words[start:end]))
        for doc_id, (start, end) in enumerate(spans)
    ]
    expected = [(0, 100, 0, 1), (1, 80, 0, 1), (2, 100, 2, 0), (3, 79, 3, 0)]
    assert_rows(find_jaccard_components(make_documents(spark, rows)), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_tables_without_words(spark, rows):
    assert_rows(
        find_jaccard_components(make_documents(spark, rows)), brute_force_clusters(rows)
    )


def test_exclusive_shingles_are_never_overcounted(spark):
    rows = make_mixed_corpus()
    shingle_sets = build_shingle_sets(pa.array([text for _, text in rows]), 5)
    shingles_by_owner = dict(
        zip(
            compute_owner_keys(shingle_sets).tolist(),
            (shingles.tolist() for shingles in shingle_sets),
        )
    )
    frequencies = Counter(
        shingle for shingles in shingles_by_owner.values() for shingle in shingles
    )
    exact_counts = {
        owner: sum(frequencies[s] == 1 for s in shingles)
        for owner, shingles in shingles_by_owner.items()
    }
    estimated_counts = dict(
        collect_rows(
            count_exclusive_shingles(
                make_documents(spark, rows), 5, frequencies.total()
            )
        )
    )
    assert all(
        count <= exact_counts[owner] for owner, count in estimated_counts.items()
    )
    assert sum(estimated_counts.values()) > 0.4 * sum(exact_counts.values())


def test_sample_documents_match_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows(near_duplicate_documents(spark, data_dir), brute_force_clusters(rows))
