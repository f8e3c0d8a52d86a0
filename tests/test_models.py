"""Hold-out split, both regression models, batch scoring and the saved-model check on sf0.01."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import sale_row
from wonlens.operators import cleaning, models
from wonlens.schema import sale_schema
from wonlens.sources.tables import pending_orders, sale_records


@pytest.fixture(scope="module")
def trained(spark, sf001):
    cleaned, bounds = cleaning.clean_sales(sale_records(spark, sf001))
    split = models.split_rows(cleaned)
    return cleaned, bounds, split, models.train_models(split)


def test_split_share_and_stability(trained):
    cleaned, _, split, _ = trained
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    n = counts["train"] + counts["test"]
    assert n == cleaned.count() and abs(counts["test"] / n - 0.2) <= 0.02
    again = models.split_rows(cleaned.repartition(3).orderBy(F.rand(7)))
    assert again.subtract(split).count() == 0 and split.subtract(again).count() == 0
    sides = split.groupBy(*cleaned.columns).agg(F.count_distinct("split").alias("sides"))
    assert sides.where("sides > 1").count() == 0


def test_other_rows_do_not_move_a_row(trained):
    cleaned, _, split, _ = trained
    fewer = models.split_rows(cleaned.where(F.col("order_id") % 3 != 0))
    assert fewer.exceptAll(split).count() == 0


def test_too_little_data_is_an_error(spark):
    rows = [sale_row(i, "서울", "전자", float(i)) for i in range(10)]
    with pytest.raises(ValueError, match="too little data"):
        models.split_rows(spark.createDataFrame(rows, sale_schema()))


def test_models_reach_their_quality_bars(trained):
    _, _, _, t = trained
    linear_r2, _ = t.metrics["linear"]
    boosted_r2, boosted_mae = t.metrics["boosted"]
    assert linear_r2 >= 0.70 and boosted_r2 >= 0.85 and boosted_r2 > linear_r2
    assert t.best == "boosted" and boosted_mae > 0
    assert t.models["linear"].stages[0] is t.models["boosted"].stages[0]


def test_boosted_refit_is_reproducible(trained):
    _, _, split, t = trained
    again = models.train_models(split, ("boosted",))
    test = split.where("split = 'test'").drop("split").limit(500)
    assert models.prediction_mismatches(t.models["boosted"], again.models["boosted"], test)[1] == 0


def test_pending_orders_all_get_a_finite_prediction(spark, sf001, trained):
    cleaned, bounds, _, t = trained
    pending = pending_orders(spark, sf001)
    scored = models.predict(t.models[t.best], pending)
    assert scored.count() == pending.count()
    assert scored.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    unseen = pending.where(F.col("region") == "세종").select("order_id")
    assert scored.join(unseen, "order_id").count() == unseen.count() > 0
    labels = {c: [r[0] for r in cleaned.select(c).distinct().collect()] for c in ["region", "category", "payment_method", "customer_gender"]}
    known = F.lit(True)
    for c, seen in labels.items():
        known = known & F.col(c).isin([v for v in seen if v is not None])
    base = F.col("quantity") * F.col("unit_price")
    usable = pending.where(known & (base >= bounds.lower) & (base <= bounds.upper)).select("order_id", base.alias("base"))
    corr = usable.join(scored, "order_id").agg(F.corr("base", "prediction")).first()[0]
    assert corr >= 0.9


def test_saved_model_predicts_identically(spark, trained, tmp_path):
    _, _, split, t = trained
    test = split.where("split = 'test'").drop("split")
    result = models.save_and_reload(t.models[t.best], str(tmp_path / "model"), test).first()
    assert result["reload_ok"] and result["mismatches"] == 0 and result["size_bytes"] > 0
    assert result["checked_rows"] == test.count()
    with pytest.raises(AssertionError, match="differs"):
        models.assert_same_predictions(t.models["boosted"], t.models["linear"], test)


def test_failed_save_stops(trained, tmp_path):
    _, _, split, t = trained
    blocker = tmp_path / "taken"
    blocker.write_text("a file where the model folder should go")
    with pytest.raises(Exception):
        models.save_and_reload(t.models["linear"], str(blocker), split.limit(10).drop("split"))
    assert os.path.isfile(blocker)


def test_prep_description(trained, spark):
    _, _, split, _ = trained
    prep = models.feature_prep().fit(split.where("split = 'train'"))
    rows = {r["feature"]: r for r in models.describe_prep(prep, spark).collect()}
    assert rows["quantity"]["kind"] == "numeric" and rows["region"]["levels"] >= 9
    assert math.isfinite(rows["unit_price"]["scale_std"])


def test_a_second_scoring_call_trains_nothing(spark, spring, tmp_path, monkeypatch):
    split = models.split_rows(spring.where("amount IS NOT NULL"))
    monkeypatch.setattr(models, "boosted_estimator", lambda *args: models.GBTRegressor(featuresCol="features", labelCol=models.LABEL, maxIter=2, seed=1))
    first = models.best_model(split, str(tmp_path))
    train = models.train_models

    def untrained(split):
        raise RuntimeError("trained again")

    monkeypatch.setattr(models, "train_models", untrained)
    second = models.best_model(split.repartition(5), str(tmp_path))
    assert models.prediction_mismatches(first, second, spring) == (300, 0)
    with pytest.raises(RuntimeError, match="trained again"):  # other rows need another model
        models.best_model(split.where("order_id > 1"), str(tmp_path))
    monkeypatch.setattr(models, "train_models", train)


def test_trees_see_equal_rows_once_and_come_out_the_same(spark, spring):
    split = models.split_rows(spring.where("amount IS NOT NULL"))
    train = split.drop("split")
    twice = train.unionByName(train.withColumn("amount", F.col("amount") + 1000))
    prep = models.feature_prep().fit(train)
    merged = models.merged_features(prep, twice)
    assert merged.count() == models.merged_features(prep, train).count() <= train.count()
    assert merged.agg(F.sum("rows")).first()[0] == twice.count()
    trees = models.GBTRegressor(featuresCol="features", labelCol=models.LABEL, maxIter=5, maxBins=64, seed=1)
    from_all = trees.fit(prep.transform(twice)).transform(prep.transform(train)).select("order_id", F.col("prediction").alias("all"))
    from_merged = trees.setWeightCol("rows").fit(merged).transform(prep.transform(train)).select("order_id", "prediction")
    assert from_all.join(from_merged, "order_id").where("abs(prediction - all) > 1e-6 * abs(all)").count() == 0


def test_numbers_of_many_values_are_binned_evenly(spark):
    rows = spark.range(10_000).select((F.col("id") * F.col("id")).alias("price"))
    sizes = [r["count"] for r in models._binned(rows, "price").groupBy("price").count().collect()]
    assert len(sizes) == models.BINS and sum(sizes) == 10_000 and max(sizes) < 2 * 10_000 / models.BINS
    few = spark.range(1000).select((F.col("id") % 50).alias("price"))
    assert models._binned(few, "price").exceptAll(few).count() == 0


def test_only_what_the_models_learn_from_is_dealt_out(spring, monkeypatch):
    class Preparation:
        def fit(self, train):
            raise LookupError(" ".join(train.columns))

    monkeypatch.setattr(models, "feature_prep", Preparation)
    with pytest.raises(LookupError, match="^quantity unit_price customer_age region category payment_method customer_gender amount$"):
        models.train_models(models.split_rows(spring.where("amount IS NOT NULL")))


def test_merged_rows_fill_their_tasks():
    assert [models.merged_parts(rows) for rows in (0, 25_001, 1_400_000, 10_000_000, 20_000_000)] == [1, 2, 48, 48, 80]


def test_models_trained_together_are_scored_in_one_pass(spring):
    rows = spring.where("amount IS NOT NULL")
    prep = models.feature_prep().fit(rows)
    features = prep.transform(rows).select("features", models.LABEL)
    trees = models.GBTRegressor(featuresCol="features", labelCol=models.LABEL, maxIter=1, seed=1)
    fitted = {"linear": models.linear_estimator().fit(features), "boosted": trees.fit(features)}
    passes = []

    class Counted:
        def transform(self, test):
            passes.append(test)
            return prep.transform(test)

    found = models.evaluate(Counted(), fitted, rows)
    assert len(passes) == 1 and list(found) == ["linear", "boosted"]
    for name, model in fitted.items():
        error = F.abs(F.col("amount") - F.col("prediction"))
        assert found[name][1] == pytest.approx(model.transform(features).agg(F.avg(error)).first()[0])
