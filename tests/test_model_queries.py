"""Test that model queries are independent of previously executed queries."""

from threading import Barrier

from legwork.queries import models
from legwork.queries.inputs import Inputs


def test_each_query_stores_its_own_feature_table(spark, monkeypatch, tmp_path):
    feature_dirs = iter(["first", "second"])
    monkeypatch.setattr(Inputs, "store_features", lambda _: next(feature_dirs))
    monkeypatch.setattr(models, "_data_version", lambda _: tmp_path.name)
    monkeypatch.setattr(models, "read_features", lambda _, processed_dir: processed_dir)
    inputs = Inputs(spark, str(tmp_path))
    assert [models._load_features(inputs), models._load_features(inputs)] == [
        "first",
        "second",
    ]


def test_route_publishing_and_model_training_run_concurrently(spark, monkeypatch):
    barrier = Barrier(2, timeout=30)

    def wait_at_barrier(output_dir):
        barrier.wait()
        return output_dir

    monkeypatch.setattr(models, "saved_models", lambda *_: wait_at_barrier("models"))
    monkeypatch.setattr(
        models, "publish_documents", lambda *_: wait_at_barrier("results")
    )
    assert models.prepare_scoring_folders(Inputs(spark, "unused")) == [
        "models",
        "results",
    ]
