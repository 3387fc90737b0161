"""Tests for models trained on all batches combined, and for MLlib forest import and export."""

import random

import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from hirewood.operators.exact_tree import fit_exact_tree
from hirewood.operators.features import encode_as_requests
from hirewood.operators.forest_rule import ForestSettings
from hirewood.operators.registry import LayoutMismatch
from hirewood.plans import features, features_sql, training
from hirewood.plans.models import (
    model_feature_importances,
    register_saves,
    score_records,
)
from hirewood.schemas import REQUEST_LAYOUT, TRAINER_LAYOUT
from hirewood.sources.batch_folder import BatchFolder
from hirewood.sources.mllib_models import write_mllib_model
from hirewood.sources.model_folder import load_models
from tests import brute_force
from tests.helpers import (
    timestamp_at,
    make_applicant_cells,
    run_sql,
    to_sorted_tuples,
    write_tables,
)
from tests.odd_rows import metadata


@pytest.mark.parametrize(
    ("job", "rows_sql", "least_accuracy"),
    [
        (training.train_pooled_forest, features_sql.TRAINING_FEATURES, 0.65),
        (training.train_serving_forest, features_sql.SERVING_FEATURES, 0.7),
    ],
    ids=["trainer features", "request features"],
)
@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_every_fifth_line_is_held_out(
    request, spark, tables, job, rows_sql, least_accuracy
):
    folder = request.getfixturevalue(tables)
    rows = to_sorted_tuples(
        run_sql(rows_sql, folder).select(["file_name", "line_no", "label"])
    )
    predictions = to_sorted_tuples(job(spark, folder))
    assert [row[:3] for row in predictions] == [row for row in rows if row[1] % 5 == 0]
    assert all(
        0 <= probability <= 1 and predicted == (probability > 0.5)
        for *_, probability, predicted in predictions
    )
    is_correct = [label == predicted for _, _, label, _, predicted in predictions]
    assert sum(is_correct) >= least_accuracy * len(is_correct) or len(is_correct) < 500


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    records = (
        BatchFolder(spark, small_dir)
        .numbered_records()
        .filter("employed IN ('0', '1')")
    )
    relabeled = records.withColumn(
        "employed", F.expr("if(line_no % 5 = 0, '1', employed)")
    )
    expected, actual = (
        to_sorted_tuples(
            training.train_pooled(df, str(tmp_path), layout=REQUEST_LAYOUT).drop(
                "label"
            )
        )
        for df in (records, relabeled.repartition(3))
    )
    assert expected and expected == actual


def test_rare_categories_share_last_bin_and_are_still_scored(cramped, tmp_path):
    countries = ["Norland", "Sudland"] * 30 + [f"Isle {n}" for n in range(40)]
    rows = [
        (
            1,
            line_no,
            *make_applicant_cells(
                country=country, employed=str(int(country.startswith("Isle")))
            ),
        )
        for line_no, country in enumerate(countries, 2)
    ]
    folder = write_tables(
        tmp_path / "in", batch_files=[(1, "a.csv", timestamp_at(0))], batch_rows=rows
    )
    records = BatchFolder(cramped, folder).numbered_records()
    model_folder = str(tmp_path / "out")
    settings = ForestSettings(trees=30, max_bins=3)
    predictions = training.train_pooled(records, model_folder, settings=settings)
    confusion_counts = predictions.groupBy("label", "predicted_class").count()
    assert to_sorted_tuples(confusion_counts) == [(0, 0, 12), (1, 1, 8)]
    vocabularies = load_models(cramped, model_folder).categories.select(
        "field_name", "known_values"
    )
    assert dict(to_sorted_tuples(vocabularies))["country"] == [
        "Norland",
        "Sudland",
        "Isle 0",
    ]
    rescored = score_records(
        records.filter("line_no % 5 = 0"), load_models(cramped, model_folder)
    )
    assert to_sorted_tuples(rescored.select(*predictions.columns)) == to_sorted_tuples(
        predictions
    )


def test_scoring_rejects_mismatched_feature_layout(spark, odd_dir):
    models = load_models(spark, odd_dir)
    rows = features.weighted_training_rows(spark, odd_dir)
    with pytest.raises(LayoutMismatch):
        models.score(1, rows, TRAINER_LAYOUT)
    with pytest.raises(LookupError):
        models.score(7, rows, TRAINER_LAYOUT)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_reproducible_tree_matches_brute_force(request, spark, tables):
    folder = request.getfixturevalue(tables)
    rows = [
        (row[2:-1], row[-1])
        for row in to_sorted_tuples(run_sql(features_sql.SERVING_FEATURES, folder))
    ]
    assert to_sorted_tuples(
        training.grow_reproducible_tree(spark, folder)
    ) == brute_force.exact_tree(rows, 5)


def test_split_ties_are_broken_by_lowest_feature_and_threshold(cramped):
    rng = random.Random(6)
    points = [(rng.randint(-300, 300) / 4, rng.randint(0, 1)) for _ in range(300)]
    rows = [
        ([0.0, x * sign, -x * sign], label) for x, label in points for sign in (1, -1)
    ]
    df = cramped.createDataFrame(rows, "features array<double>, label int")
    assert to_sorted_tuples(fit_exact_tree(df, max_depth=3)) == brute_force.exact_tree(
        rows, 3
    )


def assert_same_predictions(scored, forest):
    compared = forest.transform(
        scored.withColumn("features", array_to_vector("features"))
    )
    mllib_columns = ["prediction", vector_to_array("probability")[1]]
    pairs = to_sorted_tuples(
        compared.select("predicted_class", "employed_probability", *mllib_columns)
    )
    assert pairs and all(pair[:2] == pytest.approx(pair[2:]) for pair in pairs)


def test_exported_forest_gives_same_predictions_in_mllib(spark, small_dir, tmp_path):
    report = training.train_folder(spark, small_dir, str(tmp_path / "models"))
    largest_batch = report.orderBy(F.desc("training_rows")).first()
    models = load_models(spark, str(tmp_path / "models"))
    write_mllib_model(models, largest_batch.model_no, str(tmp_path / "exported"))
    rows = features.weighted_training_rows(spark, small_dir)
    batch_rows = rows.filter(F.col("file_name") == largest_batch.file_name)
    assert_same_predictions(
        models.score(largest_batch.model_no, batch_rows, TRAINER_LAYOUT),
        RandomForestClassificationModel.load(str(tmp_path / "exported")),
    )


def test_mllib_forests_are_served_unless_corrupt(spark, small_dir, tmp_path):
    rows = encode_as_requests(BatchFolder(spark, small_dir).records())
    vectors = rows.withColumn("features", array_to_vector("features"))
    forest = RandomForestClassifier(numTrees=3, seed=1).fit(vectors)
    forest.save(str(tmp_path / "rf_employment_model_1"))
    orphan_metadata_dir = tmp_path / "rf_employment_model_2/metadata"
    orphan_metadata_dir.mkdir(parents=True)
    (orphan_metadata_dir / "part-00000").write_text(metadata(12, 3))
    models = load_models(spark, str(tmp_path))
    assert to_sorted_tuples(models.registry.select("model_id", "status")) == [
        (1, "ok"),
        (2, "missing_trees"),
    ]
    assert_same_predictions(models.score(1, rows, REQUEST_LAYOUT), forest)


def test_feature_importances_match_mllib_before_and_after_export(
    spark, small_dir, tmp_path
):
    rows = encode_as_requests(BatchFolder(spark, small_dir).records())
    vectors = rows.withColumn("features", array_to_vector("features"))
    forest = RandomForestClassifier(numTrees=3, seed=1).fit(vectors)
    expected = pytest.approx(list(forest.featureImportances.toArray()))
    folder = str(tmp_path / "models")
    export_dir = str(tmp_path / "exported")
    forest.save(f"{folder}/rf_employment_model_1")
    assert [
        row[-1] for row in to_sorted_tuples(model_feature_importances(spark, folder))
    ] == expected
    write_mllib_model(load_models(spark, folder), 1, export_dir)
    loaded = RandomForestClassificationModel.load(export_dir)
    assert list(loaded.featureImportances.toArray()) == expected


def test_registry_ignores_duplicate_and_older_model_versions(spark, tmp_path):
    def register(name, *versions):
        rows = [
            (save_id, model_name, timestamp_at(time), None)
            for save_id, model_name, time in versions
        ]
        models = load_models(spark, write_tables(tmp_path / name, saved_models=rows))
        registry = register_saves(models, str(tmp_path / "registry"))
        return dict(to_sorted_tuples(registry.select("model_name", "save_id")))

    assert register("first", (5, "a", 10), (6, "b", 10)) == {"a": 5, "b": 6}
    assert register("older", (5, "a", 10), (9, "b", 0)) == {"a": 5, "b": 6}
    assert register("newer", (1, "a", 11), (2, "c", 0)) == {"a": 1, "b": 6, "c": 2}
