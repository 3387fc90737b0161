"""Test per-batch random forest training: batch eligibility, accuracy and save/load round trips."""

import random
from collections import defaultdict
from itertools import groupby, pairwise

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from hirewood import limits
from hirewood.operators.batch_list import BatchList
from hirewood.operators.forest_rule import ForestSettings
from hirewood.operators.training import fit_batches, score_batches
from hirewood.plans import features, features_sql, models, models_sql, training
from hirewood.schemas import (
    CATEGORY_CELLS,
    CATEGORY_INDEXES,
    REQUEST_LAYOUT,
    TRAINER_LAYOUT,
)
from hirewood.sources.batch_folder import BatchFolder
from hirewood.sources.model_folder import load_models
from tests.helpers import (
    append_rows,
    timestamp_at,
    make_applicant_cells,
    read_rows,
    run_sql,
    create_isolated_session,
    to_sorted_tuples,
    write_tables,
)


def make_applicants(count, seed):
    """Yield synthetic applicants labeled by experience and a non-ordinal subset of countries."""
    rng = random.Random(seed)
    for _ in range(count):
        years = rng.randrange(20)
        country_id = rng.randrange(12)
        yield make_applicant_cells(
            yearscode=str(years),
            yearscodepro=str(years // 2),
            country=f"Land {country_id}",
            haveworkedwith=f"Tool {country_id % 6}",
            employed=str(int(years >= 14 or country_id % 3 == 0)),
        )


def write_batches(folder, *batches):
    return write_tables(
        folder,
        batch_files=[
            (file_id, f"output{file_id}.csv", timestamp_at(file_id))
            for file_id in range(1, len(batches) + 1)
        ],
        batch_rows=[
            (file_id, line_no, *row)
            for file_id, batch in enumerate(batches, 1)
            for line_no, row in enumerate(batch, 2)
        ],
    )


def accuracy_expr():
    return F.avg((F.col("predicted_class") == F.col("label")).cast("int"))


def run_fit_checks(folder):
    return {
        row["file_name"]: row
        for row in run_sql(features_sql.FIT_CHECK, folder).to_pylist()
    }


def read_category_lists(folder):
    category_lists = defaultdict(list)
    indexes = run_sql(features_sql.CATEGORY_INDEXES, folder).sort_by("category_index")
    for row in indexes.to_pylist():
        category_lists[row["file_name"], row["field_name"]].append(row["field_value"])
    return category_lists


@pytest.fixture(
    scope="module",
    params=[("spark", "data_dir"), ("spark", "odd_dir"), ("cramped", "odd_dir")],
    ids="-".join,
)
def trained(request, tmp_path_factory):
    session, folder = map(request.getfixturevalue, request.param)
    model_folder = str(tmp_path_factory.mktemp("models"))
    report = training.train_folder(session, folder, model_folder).collect()
    return folder, report, load_models(request.getfixturevalue("spark"), model_folder)


def test_numbers_all_files_and_trains_eligible_ones(trained):
    folder, report, _ = trained
    checks = run_fit_checks(folder)
    assert sorted(row[:4] for row in report) == [
        (name, model_no, checks[name]["kept_rows"], checks[name]["status"])
        for model_no, name in enumerate(sorted(checks), 1)
    ]
    for row in report:
        if row.status != "ready":
            assert (row.model_name, row.accuracy) == (None, None)
            continue
        assert row.model_name == f"rf_employment_model_{row.model_no}"
        assert row.accuracy == 1 or checks[row.file_name]["label_count"] == 2
        assert row.accuracy >= 0.7 or row.training_rows < 500


def test_saved_models_include_category_lists(trained):
    folder, report, saved_models = trained
    expected = read_category_lists(folder)
    categories_df = saved_models.registry.filter("status = 'ok'").join(
        saved_models.categories, "save_id"
    )
    assert to_sorted_tuples(
        categories_df.select("model_id", "field_name", "known_values")
    ) == sorted(
        (row.model_no, field, expected[row.file_name, field])
        for row in report
        for field in CATEGORY_CELLS
        if row.status == "ready"
    )


def test_loaded_models_reproduce_reported_accuracy(spark, trained):
    folder, report, saved_models = trained
    scored_df = models.score_records(
        BatchFolder(spark, folder).numbered_records(), saved_models
    )
    accuracy_df = scored_df.groupBy("model_id", "file_name").agg(accuracy_expr())
    accuracies = {
        (model_id, name): accuracy
        for model_id, name, accuracy in to_sorted_tuples(accuracy_df)
    }
    for row in report:
        assert accuracies.get((row.model_no, row.file_name)) == pytest.approx(
            row.accuracy
        )


def test_predictions_cover_training_rows_and_match_reported_accuracy(
    spark, data_dir, odd_dir
):
    for folder in (data_dir, odd_dir):
        report_df = training.train_batch_models(spark, folder).filter(
            "status = 'ready'"
        )
        reported_accuracies = dict(
            to_sorted_tuples(report_df.select("file_name", "accuracy"))
        )
        training_rows = run_sql(features_sql.TRAINING_FEATURES, folder).select(
            [0, 1, "label"]
        )
        predictions = to_sorted_tuples(training.batch_model_predictions(spark, folder))
        assert [row[:3] for row in predictions] == [
            r for r in to_sorted_tuples(training_rows) if r[0] in reported_accuracies
        ]
        matches_by_file = defaultdict(list)
        for name, _, label, probability, predicted, class_name in predictions:
            assert 0 <= probability <= 1 and predicted == (probability > 0.5)
            assert class_name == ["Unemployed", "Employed"][predicted]
            matches_by_file[name].append(predicted == label)
        actual_accuracies = {
            name: sum(matches) / len(matches)
            for name, matches in matches_by_file.items()
        }
        assert actual_accuracies == pytest.approx(reported_accuracies)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_preview_returns_first_predictions_per_file(request, spark, tables):
    folder = request.getfixturevalue(tables)
    predictions_by_file = groupby(
        to_sorted_tuples(training.batch_model_predictions(spark, folder)),
        lambda row: row[0],
    )
    expected = [row for _, rows in predictions_by_file for row in list(rows)[:20]]
    assert (
        expected
        and to_sorted_tuples(training.preview_predictions(spark, folder)) == expected
    )


def test_forests_are_evaluated_on_next_batch_rows_with_known_categories(
    spark, data_dir, odd_dir
):
    for folder in (data_dir, odd_dir):
        checks, category_lists = run_fit_checks(folder), read_category_lists(folder)
        files = sorted(
            (timestamp, name) for _, name, timestamp in read_rows(folder, "batch_files")
        )
        ready_files = [
            name for _, name in files if checks.get(name, {}).get("status") == "ready"
        ]
        feature_rows = run_sql(features_sql.TRAINING_FEATURES, folder).to_pylist()
        expected = []
        for train_file, test_file in pairwise(ready_files):
            train_categories = {
                field: set(category_lists[train_file, field])
                for field in CATEGORY_CELLS
            }
            scorable_count = sum(
                all(
                    category_lists[test_file, field][row[f"{field}_index"]]
                    in train_categories[field]
                    for field in train_categories
                )
                for row in feature_rows
                if row["file_name"] == test_file
            )
            row_counts = (
                checks[train_file]["kept_rows"],
                checks[test_file]["kept_rows"],
                scorable_count,
            )
            expected.append((train_file, test_file, *row_counts))
        report = training.next_batch_accuracy(spark, folder).collect()
        assert sorted(row[:5] for row in report) == sorted(expected)
        assert all(
            (row.test_accuracy is None) == (row.scored_rows == 0) for row in report
        )
        large_batches = [
            row for row in report if row.training_rows >= 500 and row.scored_rows
        ]
        correct_count = sum(
            row.scored_rows * row.test_accuracy for row in large_batches
        )
        assert correct_count >= 0.65 * sum(row.scored_rows for row in large_batches)


@pytest.mark.parametrize(
    "group_rows", ["100000", "500"], ids=["in a task", "oversized"]
)
def test_forest_generalizes_to_unseen_rows(spark, tmp_path, group_rows):
    folder = write_batches(
        tmp_path, make_applicants(2000, seed=1), make_applicants(400, seed=2)
    )
    session = create_isolated_session(spark, {limits.GROUP_ROWS: group_rows})
    (result,) = training.next_batch_accuracy(session, folder).collect()
    assert result.scored_rows == 400 and result.test_accuracy >= 0.95


def test_forest_accuracy_is_close_to_mllib(spark, data_dir, tmp_path):
    single_batch_overrides = {"file_id": F.lit(1), "haveworkedwith": F.lit("any")}
    records_df = (
        BatchFolder(spark, data_dir)
        .numbered_records()
        .withColumns(single_batch_overrides)
    )
    is_held_out = F.col("line_no") % training.HOLDOUT_INTERVAL == 0
    settings = ForestSettings(40)
    counts_df = spark.createDataFrame([(1, 1)], "file_id int, row_count bigint")
    batch_list = BatchList("file_id", counts_df.select("file_id"), counts_df)
    fitted = fit_batches(batch_list, records_df.filter(~is_held_out), settings=settings)
    forests_df = fitted.forests.join(fitted.ready, "save_id")
    accuracy_df = score_batches(
        records_df.filter(is_held_out), forests_df, "file_id"
    ).agg(accuracy_expr())
    mllib_accuracy_df = training.train_pooled(
        records_df, str(tmp_path), settings=settings
    ).agg(accuracy_expr())
    assert accuracy_df.first()[0] == pytest.approx(
        mllib_accuracy_df.first()[0], abs=0.02
    )


@pytest.mark.parametrize(
    ("layout", "settings"),
    [
        (TRAINER_LAYOUT, ForestSettings()),
        (REQUEST_LAYOUT, ForestSettings(max_depth=3, max_bins=4)),
    ],
    ids=["trainer features", "request features in four bins"],
)
def test_forests_are_independent_of_group_row_limit(
    spark, small_dir, tmp_path, layout, settings
):
    def fit(max_group_rows):
        session = create_isolated_session(spark, {limits.GROUP_ROWS: max_group_rows})
        model_folder = str(tmp_path / max_group_rows)
        report_df = training.train_folder(
            session, small_dir, model_folder, layout, settings
        )
        saved_models = load_models(spark, model_folder)
        nodes_df = saved_models.registry.select("save_id", "model_id").join(
            saved_models.nodes, "save_id"
        )
        return to_sorted_tuples(report_df), sorted(nodes_df.drop("save_id").collect())

    report, nodes = fit("125000")
    assert max(row[2] for row in report) > 100
    assert (report, nodes) == fit("100")
    thresholds = defaultdict(set)
    for node in nodes:
        if node.num_categories < 0:
            thresholds[node.model_id, node.feature_index].update(node.split_values)
    assert 1 < max(map(len, thresholds.values())) < settings.max_bins


def test_job_count_does_not_grow_with_oversized_batch_count(spark, tmp_path):
    session = create_isolated_session(spark, {limits.GROUP_ROWS: "20"})
    sc = spark.sparkContext

    def count_training_jobs(num_batches):
        batches = [make_applicants(40, seed) for seed in range(num_batches)]
        folder = BatchFolder(
            session, write_batches(tmp_path / str(num_batches), *batches)
        )
        sc.setJobGroup(f"{num_batches} batches", "")
        fit_batches(
            folder.listed(), folder.rows(), REQUEST_LAYOUT, ForestSettings(max_depth=1)
        )
        return len(sc.statusTracker().getJobIdsForGroup(f"{num_batches} batches"))

    # Adaptive query execution may add or skip a broadcast, depending on which stage finishes first.
    assert count_training_jobs(30) <= count_training_jobs(2) + 5


def test_category_order_matches_mllib_string_indexer(spark, small_dir):
    expected = read_category_lists(small_dir)
    largest_file = max(
        run_fit_checks(small_dir).values(), key=lambda row: row["total_rows"]
    )["file_name"]
    records_df = (
        BatchFolder(spark, small_dir)
        .numbered_records()
        .filter(F.col("file_name") == largest_file)
    )
    indexer = StringIndexer(inputCols=CATEGORY_CELLS, outputCols=CATEGORY_INDEXES)
    mllib_labels = indexer.fit(records_df.replace("", None)).labelsArray
    assert list(map(list, mllib_labels)) == [
        expected[largest_file, field] for field in CATEGORY_CELLS
    ]


def test_training_vectors_include_mllib_categorical_metadata(spark, tmp_path):
    features_df = features.training_features(
        spark, write_batches(tmp_path, make_applicants(300, seed=1))
    )
    vectors_df = features.build_training_vectors(features_df)
    nominal_attrs = vectors_df.schema["features"].metadata["ml_attr"]["attrs"][
        "nominal"
    ]
    assert {attr["idx"]: attr["num_vals"] for attr in nominal_attrs} == {
        5: 1,
        6: 1,
        7: 12,
        8: 6,
    }
    assert " in {" in RandomForestClassifier(numTrees=1).fit(vectors_df).toDebugString


def test_training_is_independent_of_row_order(spark, tmp_path):
    rows = list(make_applicants(300, seed=1))
    folder = write_batches(tmp_path / "in", rows, rows[::-1])
    training.train_folder(spark, folder, str(tmp_path / "models"))
    nodes_df = load_models(spark, str(tmp_path / "models")).nodes.drop("save_id")
    assert {
        count
        for *_, count in to_sorted_tuples(nodes_df.groupBy(*nodes_df.columns).count())
    } == {2}


def test_reports_untrainable_oversized_batches(spark, tmp_path):
    unlabeled_rows = [make_applicant_cells(employed="")] * 20
    high_cardinality_rows = [
        make_applicant_cells(),
        *(make_applicant_cells(country=str(n), employed="") for n in range(20)),
    ]
    folder = write_batches(tmp_path / "in", unlabeled_rows, high_cardinality_rows)
    session = create_isolated_session(spark, {limits.GROUP_ROWS: "10"})
    report_df = training.train_folder(session, folder, str(tmp_path / "models"))
    outcomes = to_sorted_tuples(report_df.select("training_rows", "status"))
    assert outcomes == [(0, "no_usable_rows"), (1, "too_many_categories")]
    report_df = training.train_folder(
        session, folder, str(tmp_path / "models"), REQUEST_LAYOUT
    )
    assert to_sorted_tuples(report_df.select("status", "accuracy")) == [
        ("no_usable_rows", None),
        ("ready", 1.0),
    ]


def test_saving_replaces_model_with_same_name(spark, tmp_path):
    model_folder = str(tmp_path / "models")
    for label in "10":
        folder = write_batches(tmp_path / label, [make_applicant_cells(employed=label)])
        training.train_folder(spark, folder, model_folder)
    saved_models = load_models(spark, model_folder)
    assert to_sorted_tuples(
        saved_models.registry.select("model_id", "replaced_saves", "status")
    ) == [(1, 1, "ok")]
    scored_df = models.score_records(BatchFolder(spark, folder).records(), saved_models)
    assert to_sorted_tuples(scored_df.select("employment_label")) == [("Unemployed",)]


def test_retraining_follows_the_plan(spark, small_dir):
    columns = ["file_name", "model_name", "decision"]
    plan = run_sql(models_sql.RETRAIN_PLAN, small_dir).select(columns)
    report_df = training.retrain_outdated_models(spark, small_dir)
    expected = [row for row in to_sorted_tuples(plan) if row[2] not in ("keep", "skip")]
    assert (
        expected
        and to_sorted_tuples(report_df.filter("decision != 'skip'").select(*columns))
        == expected
    )
    assert set(to_sorted_tuples(report_df.select(columns[::2]))) <= set(
        to_sorted_tuples(plan.select(columns[::2]))
    )


def test_retrains_later_models_when_new_file_shifts_numbering(spark, tmp_path):
    folder = write_batches(
        tmp_path / "in",
        *([make_applicant_cells(country=f"Land {n}")] for n in (1, 2, 3)),
    )
    model_folder = str(tmp_path / "models")
    training.train_folder(spark, folder, model_folder)
    append_rows(folder, "batch_files", [(10, "output10.csv", timestamp_at(10))])
    append_rows(
        folder, "batch_rows", [(10, 2, *make_applicant_cells(country="Land 10"))]
    )
    existing_models = load_models(spark, model_folder)
    report_df = training.train_folder(
        spark, folder, model_folder, existing=existing_models
    )
    decisions = to_sorted_tuples(report_df.select("model_no", "decision"))
    assert decisions == [(2, "replace"), (3, "replace"), (4, "train")]
    saved_models = load_models(spark, model_folder)
    countries_df = saved_models.registry.join(
        saved_models.categories.filter("field_name = 'country'"), "save_id"
    )
    assert to_sorted_tuples(countries_df.select("model_id", "known_values")) == [
        (model_id, [f"Land {n}"]) for model_id, n in enumerate((1, 10, 2, 3), 1)
    ]


@pytest.mark.parametrize(
    "job",
    [
        training.train_batch_models,
        training.retrain_outdated_models,
        training.batch_model_predictions,
        training.preview_predictions,
        training.next_batch_accuracy,
        training.train_pooled_forest,
        training.train_serving_forest,
        training.grow_reproducible_tree,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
