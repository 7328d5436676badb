"""Tests for the models on held-out data. All people and file deliveries are synthetic."""

import random
import re
import string
from collections import Counter

import pytest

from loadquay.learning import deliveries, file_router, name_matcher
from loadquay.operators.routing import with_registry_entry
from loadquay.plans import learned
from loadquay.scratch import materialize
from loadquay.sources.tables import PEOPLE_SCHEMA, read_landed, read_tables
from tests.support import (
    START,
    assert_rows,
    make_file_rows,
    make_dataframe,
    make_line_table,
    make_registry,
    collect_rows,
)


def test_router_classifies_held_out_files(spark, data_dir):
    lines_df, registry_df = read_landed(spark, data_dir)
    labelled_df = materialize(
        with_registry_entry(
            file_router.extract_file_features(lines_df), registry_df, "semi"
        )
    )
    table_by_file = dict(
        sorted(collect_rows(labelled_df.select("file_name", "table_name").distinct()))
    )
    training_files = {table: name for name, table in table_by_file.items()}.values()
    is_training_file = labelled_df["file_name"].isin(*training_files)
    model = file_router.train_router(labelled_df.filter(is_training_file))
    held_out_df = labelled_df.filter(~is_training_file).drop("table_name")
    predictions = collect_rows(file_router.predict_tables(held_out_df, model))
    assert len(predictions) == len(table_by_file) - len(training_files) > 20
    assert sum(
        table_by_file[name] == table for name, table, _ in predictions
    ) >= 0.9 * len(predictions)


def test_misnamed_files_are_routed_correctly_regardless_of_partitioning(
    spark, data_dir
):
    predictions = collect_rows(learned.learn_file_router(spark, data_dir))
    assert all(0 < confidence <= 1 for _, _, confidence in predictions)
    label_pairs = [
        (re.split("[-_]", name.lower())[0], table) for name, table, _ in predictions
    ]
    known_pairs = [
        pair for pair in label_pairs if pair[0] in ("contacts", "payments", "readings")
    ]
    assert known_pairs and all(
        expected == predicted for expected, predicted in known_pairs
    )
    lines_df, registry_df = read_landed(spark, data_dir)
    assert_rows(
        file_router.suggest_tables(lines_df.repartition(5), registry_df), predictions
    )


def test_matcher_distinguishes_typos_from_different_people(spark):
    """In this dataset, a doubled letter is a typo and a different number is a different person."""
    rng = random.Random(0)
    people, lines, expected = [], ["name,email"], []
    for i in range(240):
        stem = "".join(rng.sample(string.ascii_lowercase, 10))
        people.append((i, f"{stem} 1", f"job {i}", f"{stem}@example.com", START))
        if i % 5 == 0:
            people.append(
                (-i - 1, f"{stem} {3 + i % 7}", "other", f"{-i}@example.org", START)
            )
        name_variant = [f"{stem.upper()}  1", f"{stem[:5]}{stem[4:]} 1", f"{stem} 2"][
            i % 3
        ]
        is_same_person, is_held_out = i % 3 != 2, i >= 150
        email = "" if is_held_out else f"{stem if is_same_person else i}@example.com"
        lines.append(f"{name_variant},{email}")
        if is_held_out:
            expected.append((name_variant, f"job {i}" if is_same_person else None))
    lines.append(f"{people[0][1]},")
    matched_df = name_matcher.fuzzy_match_records(
        make_line_table(spark, make_file_rows("emails.csv", lines)),
        make_dataframe(spark, PEOPLE_SCHEMA, people),
    )
    assert matched_df.count() == 240
    assert_rows(matched_df.filter("email = ''").select("name", "job"), expected)


def test_matcher_beats_accept_all_baseline_on_held_out_candidates(spark, data_dir):
    emails_df, people_df = read_tables(spark, data_dir, "email_lines", "people")
    unmatched_df = name_matcher.find_unmatched_records(emails_df, people_df)
    labelled_df = name_matcher.build_labelled_candidates(
        unmatched_df, name_matcher.prepare_warehouse_entries(people_df)
    )
    labelled_df = materialize(labelled_df.dropna(subset="label"))
    # Warehouse name pairs occur in both directions; hold them out together to avoid data leakage.
    holdout_filter = "crc32(least(skeleton, suggestion)) % 3 = 0"
    model = name_matcher.train_matcher(labelled_df.filter(f"NOT {holdout_filter}"))
    scored_df = name_matcher.score_candidates(
        labelled_df.filter(f"{holdout_filter} AND edit != 'same'"), model
    )
    confusion_matrix = Counter(
        collect_rows(scored_df.selectExpr("label = 1", "match_score >= 0.5"))
    )
    assert confusion_matrix[True, True] >= max(5, 4 * confusion_matrix[True, False])
    assert confusion_matrix[False, False] >= max(5, 19 * confusion_matrix[False, True])


def test_anomalous_deliveries_are_detected_against_historical_baselines(spark):
    rng = random.Random(0)

    def make_delivery(name, size=None, line=lambda amount: f"item,{amount:.2f}"):
        amounts = (rng.uniform(10, 90) for _ in range(size or rng.randint(80, 120)))
        return make_file_rows(f"sales_{name}.csv", ["item,amount", *map(line, amounts)])

    registry_df = make_registry(
        spark, {"sales": '{"item": "STRING", "amount": "FLOAT"}'}
    )
    history = [make_delivery(i) for i in range(20)]
    history += [
        make_delivery(f"bad {i}", line=lambda amount: f"{amount:.1f},item")
        for i in range(9)
    ]
    new_deliveries = {
        None: make_delivery("plain"),
        "size": make_delivery("huge", size=5_000),
        "magnitude": make_delivery(
            "cents", line=lambda amount: f"item,{amount * 1000:.0f}"
        ),
        "malformed_share": make_delivery(
            "semicolons", line=lambda amount: f"item;{amount:.2f}"
        ),
        "invalid_share": make_delivery(
            "swapped", line=lambda amount: f"{amount:.1f},items"
        ),
        "empty_share": make_delivery("blank", line=lambda amount: "item,"),
    }
    baselines = deliveries.fit_baselines(
        deliveries.compute_file_metrics(make_line_table(spark, *history), registry_df)
    )
    metrics_df = deliveries.compute_file_metrics(
        make_line_table(spark, *new_deliveries.values()), registry_df
    )
    scored_df = deliveries.score_files(metrics_df, baselines)
    assert_rows(
        scored_df.selectExpr("file_name", "IF(unusual, measure, NULL)"),
        [(rows[0][0], metric) for metric, rows in new_deliveries.items()],
    )


@pytest.mark.parametrize(
    "plan",
    [
        learned.learn_file_router,
        learned.learn_name_matcher,
        learned.learn_unusual_deliveries,
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, odd_dir, empty_dir, plan):
    assert collect_rows(plan(spark, odd_dir))
    assert not collect_rows(plan(spark, empty_dir))
