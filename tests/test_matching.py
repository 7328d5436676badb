"""Tests for fuzzy name matching and record linkage against brute-force implementations."""

import itertools
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadquay.operators import near_match
from loadquay.operators.components import connected_components
from loadquay.operators.near_match import find_near_neighbours, find_near_pairs
from loadquay.plans.joining import link_contacts_transitively, suggest_near_names
from loadquay.scratch import scratch_root
from tests.support import (
    assert_rows,
    read_feed_pairs,
    make_dataframe,
    collect_rows,
    settings,
    read_table_rows,
)


def is_one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    prefix_len = next(
        (i for i, pair in enumerate(zip(a, b)) if pair[0] != pair[1]),
        min(len(a), len(b)),
    )
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def expected_suggestions(names, known_names):
    neighbours = {
        name: [other for other in known_names if is_one_edit_apart(name, other)]
        for name in names
    }
    return {
        name: (len(matches), min(matches))
        for name, matches in neighbours.items()
        if matches
    }


def merge_overlapping_sets(node_sets):
    """Merge the given sets until none overlap."""
    component_by_node = {}
    for node_set in node_sets:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in node_set)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def create_names_df(spark, names):
    return make_dataframe(spark, "name string", [(name,) for name in names])


def test_every_neighbour_is_counted_exactly_once(spark):
    alphabet = "a\N{ZERO WIDTH NO-BREAK SPACE}\N{GRINNING FACE}"
    words = [
        "".join(w)
        for size in range(1, 6)
        for w in itertools.product(alphabet, repeat=size)
    ]
    words += [
        "x" * size + suffix
        for size in (61, 62, 63, 64, 2_000)
        for suffix in ("", "y", "z", "yz")
    ]
    random.Random(0).shuffle(words)
    names, known_names = words[::2], words[1::2]
    groups = defaultdict(list)
    for name, _, _, count, suggestion in collect_rows(
        find_near_neighbours(
            create_names_df(spark, names), create_names_df(spark, known_names)
        )
    ):
        groups[name].append((count, suggestion))
    actual = {
        name: (sum(n for n, _ in group), min(s for _, s in group))
        for name, group in groups.items()
    }
    assert actual == expected_suggestions(names, known_names)


def test_neighbours_report_edit_type_and_position(spark):
    names_df = create_names_df(
        spark, ["Karin", "Kairn", "Karn", "Karrin", "Karen", "Kirna", "K" * 10**6]
    )
    neighbours_df = find_near_neighbours(
        names_df, create_names_df(spark, ["Karin"]), swaps=True
    )
    assert_rows(
        neighbours_df.filter("name != 'Karin' OR edit = 'same'").drop("candidates"),
        [
            ("Karin", "same", 0, "Karin"),
            ("Kairn", "swapped", 3, "Karin"),
            ("Karn", "dropped", 4, "Karin"),
            ("Karrin", "added", 3, "Karin"),
            ("Karen", "replaced", 4, "Karin"),
        ],
    )


def test_pairs_include_all_candidates_one_substitution_apart(spark):
    known_df = create_names_df(spark, ["Karin", "Karen", "Karun", "Katen"])
    pairs_df = find_near_pairs(create_names_df(spark, ["Karan"]), known_df).select(
        "suggestion", "place"
    )
    assert_rows(pairs_df, [("Karin", 4), ("Karen", 4), ("Karun", 4)])


def test_names_are_not_stored_or_shuffled_once_per_character(spark):
    def count_shuffled_rows(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    rng = random.Random(0)
    known_names = ["".join(rng.choices("abcdefgh", k=40)) for _ in range(1_000)]
    names = [f"{name[:i % 40]}x{name[i % 40:]}" for i, name in enumerate(known_names)]
    scratch_dir = Path(scratch_root(spark))
    existing_paths = set(scratch_dir.iterdir())
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        pairs_df = find_near_pairs(
            create_names_df(spark, names), create_names_df(spark, known_names)
        )
        pairs = [(row.name, row.suggestion) for row in pairs_df.collect()]
    assert sorted(pairs) == sorted(zip(names, known_names))
    new_files = [
        file
        for folder in set(scratch_dir.iterdir()) - existing_paths
        for file in folder.iterdir()
    ]
    assert sum(file.stat().st_size for file in new_files) < len("".join(names))
    plan = pairs_df._jdf.queryExecution().executedPlan()
    assert 0 < count_shuffled_rows(plan) <= 6 * len(names) + 2 * len(known_names)


@pytest.mark.parametrize("crowded_from", [200, 1_000_000])
def test_every_pair_is_found_once_regardless_of_block_size(
    spark, any_size, monkeypatch, crowded_from
):
    monkeypatch.setattr(near_match, "_CHARACTERS_PER_BUCKET", 500)
    monkeypatch.setattr(near_match, "_CROWDED_BLOCK_CHARACTERS", crowded_from)
    words = [
        "".join(w) for size in range(6) for w in itertools.product("a é", repeat=size)
    ]
    expected = [
        (a, b)
        for a in words
        for transpositions in [
            {a[:i] + a[i : i + 2][::-1] + a[i + 2 :] for i in range(len(a) + 1)}
        ]
        for b in words
        if b in transpositions or is_one_edit_apart(a, b)
    ]
    names_df = create_names_df(spark, [*words, None])
    pairs_df = find_near_pairs(names_df, names_df, swaps=True, own_replacements=False)
    assert_rows(pairs_df.select("name", "suggestion"), expected)


def test_all_neighbours_are_found_when_many_names_share_a_prefix(spark):
    prefix = "unknown guest " * 5
    known_df = spark.range(30_000).selectExpr(
        f"concat('{prefix}', lpad(id, 5, '0')) AS name"
    )
    neighbours_df = find_near_neighbours(
        create_names_df(spark, [f"{prefix}1234x", f"{prefix}x2345"]), known_df
    )
    totals_df = neighbours_df.groupBy("name").agg(
        F.sum("candidates"), F.min("suggestion")
    )
    assert_rows(
        totals_df,
        [
            (f"{prefix}1234x", 10, f"{prefix}12340"),
            (f"{prefix}x2345", 3, f"{prefix}02345"),
        ],
    )


def test_very_long_names_are_compared_in_linear_time(spark):
    name = "".join(random.Random(0).choices("abc\N{GRINNING FACE}", k=250_000))
    neighbours_df = find_near_neighbours(
        create_names_df(spark, [f"{name}x"]), create_names_df(spark, [f"{name}y"])
    )
    assert_rows(neighbours_df.select("edit", "place"), [("replaced", 250_001)])


def test_connected_components_of_chains_stars_and_pairs(spark):
    nodes = [f"n{i}" for i in random.Random(1).sample(range(400), 400)]
    edges = [
        *itertools.pairwise(nodes[:150]),
        *((nodes[150], node) for node in nodes[151:300]),
    ]
    edges += [
        *zip(nodes[300::2], nodes[301::2]),
        (nodes[1], nodes[0]),
        (nodes[0], nodes[0]),
    ]
    nodes_by_component = defaultdict(set)
    labels = collect_rows(
        connected_components(make_dataframe(spark, "a string, b string", edges))
    )
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len(nodes)
    assert set(map(frozenset, nodes_by_component.values())) == merge_overlapping_sets(
        edges
    )


def test_connected_components_converges_with_contraction_only(spark, large):
    edges_df = make_dataframe(spark, "a int, b int", [(1, 2), (2, 3), (3, 4), (8, 9)])
    labels = dict(collect_rows(connected_components(edges_df)))
    assert labels[1] == labels[2] == labels[3] == labels[4] != labels[8] == labels[9]


def test_connected_components_cleans_up_intermediate_scratch_data(spark):
    existing_paths = set(Path(scratch_root(spark)).iterdir())
    labels_df = connected_components(
        spark.range(3_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert_rows(
        labels_df.selectExpr("count(*)", "count(DISTINCT component)"), [(3_001, 1)]
    )
    assert len(set(Path(scratch_root(spark)).iterdir()) - existing_paths) == 1


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_suggestions_for_unmatched_names(spark, request, folder):
    folder = request.getfixturevalue(folder)
    known_names = {row["name"] for row in read_table_rows(folder, "people")} - {
        None,
        "",
    }
    unmatched_names = (
        {name for name, _ in read_feed_pairs(folder, "email_lines")}
        - known_names
        - {""}
    )
    expected = [
        (name, *summary)
        for name, summary in expected_suggestions(unmatched_names, known_names).items()
    ]
    assert expected
    assert_rows(suggest_near_names(spark, folder), expected)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_names_linked_by_emails_and_phones(spark, request, folder):
    folder = request.getfixturevalue(folder)
    names_by_contact = defaultdict(set)
    for feed in ("email_lines", "phone_lines"):
        for name, value in read_feed_pairs(folder, feed):
            if name:
                names_by_contact[(feed, value) if value else name].add(name)
    groups = merge_overlapping_sets(names_by_contact.values())
    expected = [(name, min(group), len(group)) for group in groups for name in group]
    assert_rows(link_contacts_transitively(spark, folder), expected)
