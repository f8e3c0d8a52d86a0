"""Hold-out split, shared feature preparation and the two regression models.

Both models are Spark ML pipelines whose first stage is one fitted feature
preparation (median imputation and standard scaling of the numeric columns,
index and one-hot encoding of the label columns with a bucket for labels
never seen in training), so a saved model carries its preparation with it.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from wonlens.schema import SALE_COLUMN_NAMES

NUMERIC_FEATURES = ["quantity", "unit_price", "customer_age"]
CATEGORICAL_FEATURES = ["region", "category", "payment_method", "customer_gender"]
LABEL = "amount"
SEED = 42
MIN_ROWS = 100
#: The columns that the models learn from. Rows equal in them are one to the models, whatever else they hold.
MODEL_COLUMNS = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL]
#: Training rows in a partition, about; some 10 MB, and more for their features.
ROWS_PER_TASK = 200_000
#: Bins of a numeric feature in the boosted trees.
BINS = 64
#: Merged rows in a partition: as few as the first number while there are up to MERGED_PARTS of them, then as many as the
#: second. The trees pass over them once for each of their levels, so starting tasks must not take longer than their work.
MERGED_PER_TASK = (25_000, 250_000)
MERGED_PARTS = 48


def split_rows(cleaned: DataFrame, test_fraction: float = 0.2, seed: int = SEED, min_rows: int = MIN_ROWS) -> DataFrame:
    """Every row once, with ``split`` 'train' or 'test'.

    The side is a fixed function of the row's values and the seed: a row is held
    out if its hash falls into the lowest ``test_fraction`` of all hashes. Rows
    that come or go later move no other row, and identical rows share a side.
    The test share is near the fraction, not equal to it. Fewer than
    ``min_rows`` rows is an error.
    """
    n = cleaned.limit(min_rows).count()
    if n < min_rows:
        raise ValueError(f"too little data to train and evaluate: {n} rows, at least {min_rows} needed")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in cleaned.columns]), 11)
    return cleaned.withColumn("split", F.when(place < int(test_fraction * 2**53), "test").otherwise("train"))


def feature_prep(numeric: Sequence[str] = NUMERIC_FEATURES, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> Pipeline:
    """Unfitted preparation producing a ``features`` vector."""
    numeric, categorical = list(numeric), list(categorical)
    imputed = [f"_imp_{c}" for c in numeric]
    indexed = [f"_idx_{c}" for c in categorical]
    onehot = [f"_oh_{c}" for c in categorical]
    stages = [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_num", handleInvalid="keep"),
        StandardScaler(inputCol="_num", outputCol="_num_scaled", withMean=True, withStd=True),
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep", dropLast=True),
        VectorAssembler(inputCols=["_num_scaled"] + onehot, outputCol="features"),
    ]
    return Pipeline(stages=stages)


def linear_estimator() -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction", regParam=0.0, solver="normal")


def boosted_estimator(seed: int = SEED, trees: int = 40, depth: int = 6) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features", labelCol=LABEL, predictionCol="prediction", maxIter=trees, maxDepth=depth, stepSize=0.3,
        seed=seed, maxBins=BINS, weightCol="rows",
    )


def _binned(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with each value of a numeric column replaced by the mean of its bin, if there are more than BINS values.

    The bins hold about equally many rows. Their borders lie midway between two
    means. The trees split there too, so values met later fall into the same bins.
    """
    counts = rows.groupBy(F.col(column).cast("double").alias("x")).count()
    values, total = counts.agg(F.count("*"), F.sum("count")).first()
    if values <= BINS:
        return rows
    before = F.sum("count").over(Window.orderBy("x")) - F.col("count")
    bins = counts.withColumn("bin", F.floor(before * BINS / total)).groupBy("bin")
    means = sorted(r["mean"] for r in bins.agg((F.sum(F.col("x") * F.col("count")) / F.sum("count")).alias("mean")).collect())
    borders = [-math.inf, *((a + b) / 2 for a, b in zip(means, means[1:])), math.inf]
    placed = Bucketizer(splits=borders, inputCol=column, outputCol="_bin").transform(rows.withColumn(column, F.col(column).cast("double")))
    return placed.withColumn(column, F.get(F.lit(means), F.col("_bin").cast("int"))).drop("_bin")


def merged_parts(rows: int) -> int:
    """Partitions for so many merged rows, the same on every cluster, so that a refit adds up in the same order."""
    least, most = MERGED_PER_TASK
    return max(1, min(MERGED_PARTS, -(-rows // least)), -(-rows // most))


def merged_features(prep: PipelineModel, train: DataFrame) -> DataFrame:
    """(features, amount, rows): one row for all training rows of equal features, with their mean amount and number.

    Trees for squared errors come out the same from these weighted rows as from
    all rows, since the spread within a group is the same on any split. The
    groups are at most as many as the combinations of bins and labels.
    """
    imputer, *rest = prep.stages
    filled = imputer.transform(train)
    numeric = imputer.getOutputCols()
    for column in numeric:
        filled = _binned(filled, column)
    keys = [*numeric, *CATEGORICAL_FEATURES]
    merged = filled.groupBy(*keys).agg(F.avg(LABEL).alias(LABEL), F.count("*").cast("double").alias("rows")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dealt = merged.repartition(merged_parts(merged.count()), *keys).sortWithinPartitions(*keys)
        features = PipelineModel(stages=rest).transform(dealt).select("features", LABEL, "rows").persist(StorageLevel.MEMORY_AND_DISK)
        features.count()
        return features
    finally:
        merged.unpersist()


def evaluate(prep: PipelineModel, fitted: dict[str, Model], test: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """R^2 against the mean test label, and mean absolute error, of each model. One aggregate prepares each row once for all."""
    scored, y = prep.transform(test), F.col(LABEL)
    measures = [F.var_pop(y).alias("vp"), F.count(F.lit(1)).alias("n")]
    for name, model in fitted.items():
        scored = model.transform(scored).withColumnRenamed("prediction", f"_by_{name}")
        error = y - F.col(f"_by_{name}")
        measures += [F.sum(error * error).alias(f"sse_{name}"), F.avg(F.abs(error)).alias(f"mae_{name}")]
    m = scored.agg(*measures).first()
    return {name: (None if not m["vp"] else 1.0 - m[f"sse_{name}"] / (m["n"] * m["vp"]), m[f"mae_{name}"]) for name in fitted}


@dataclass
class TrainedModels:
    train_rows: int
    test_rows: int
    models: dict[str, PipelineModel] = field(default_factory=dict)
    metrics: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)

    @property
    def best(self) -> str:
        """Highest R^2; ties go to the first model trained (linear)."""
        best_name, best_r2 = None, None
        for name, (r2, _) in self.metrics.items():
            if r2 is not None and (best_r2 is None or r2 > best_r2):
                best_name, best_r2 = name, r2
        return best_name if best_name is not None else next(iter(self.metrics))


def train_models(split: DataFrame, which: Sequence[str] = ("linear", "boosted"), seed: int = SEED) -> TrainedModels:
    """Fit one shared preparation on the train rows, then each estimator on top of it.

    The rows are dealt out by their values and sorted, so that a refit sees them
    in the same order however the input was split.
    """
    train = split.where(F.col("split") == "train").select(*MODEL_COLUMNS)
    test = split.where(F.col("split") == "test").select(*SALE_COLUMN_NAMES)
    sizes = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    parts = -(-sizes.get("train", 0) // ROWS_PER_TASK) or 1
    train = train.repartition(parts, *MODEL_COLUMNS).sortWithinPartitions(*MODEL_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prep = feature_prep().fit(train)
        out = TrainedModels(train_rows=sizes.get("train", 0), test_rows=sizes.get("test", 0))
        fitted = {}
        for name in which:
            if name == "linear":
                fitted[name] = linear_estimator().fit(prep.transform(train).select("features", LABEL))
            else:
                features = merged_features(prep, train)
                fitted[name] = boosted_estimator(seed).fit(features)
                features.unpersist()
            out.models[name] = PipelineModel(stages=[prep, fitted[name]])
        out.metrics = evaluate(prep, fitted, test)
        return out
    finally:
        train.unpersist()


def training_digest(split: DataFrame) -> str:
    """SHA-256 over all rows of both sides, in any order, and over the settings of every stage."""
    rows = split.agg(F.count("*"), F.sum(F.xxhash64("split", *SALE_COLUMN_NAMES).cast("decimal(38,0)"))).first()
    stages = [*feature_prep().getStages(), linear_estimator(), boosted_estimator()]
    settings = [(type(s).__name__, sorted((p.name, str(v).replace(s.uid, "")) for p, v in s.extractParamMap().items())) for s in stages]
    return hashlib.sha256(repr((tuple(rows), settings)).encode()).hexdigest()


def best_model(split: DataFrame, store: str) -> PipelineModel:
    """The better of both models, trained on the first call and read from ``store`` on later ones.

    A saved model is used for the same rows and settings only. The note of where it
    lies is written last, so a save that broke off is not found.
    """
    spark = split.sparkSession
    folder = f"{store}/{training_digest(split)}"
    try:
        return PipelineModel.load(spark.read.schema("path string").parquet(f"{folder}/saved").first()["path"])
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    trained = train_models(split)
    path = f"{folder}/{trained.best}-{uuid.uuid4().hex[:12]}"
    trained.models[trained.best].save(path)
    spark.createDataFrame([(path,)], "path string").write.mode("ignore").parquet(f"{folder}/saved")
    return trained.models[trained.best]


def metrics_frame(trained: TrainedModels, spark) -> DataFrame:
    rows = [(name, trained.train_rows, trained.test_rows, r2, mae) for name, (r2, mae) in trained.metrics.items()]
    return spark.createDataFrame(rows, "model string, train_rows bigint, test_rows bigint, r2 double, mae double")


def comparison_frame(trained: TrainedModels, spark) -> DataFrame:
    best = trained.best
    rows = [(name, r2, mae, name == best) for name, (r2, mae) in trained.metrics.items()]
    return spark.createDataFrame(rows, "model string, r2 double, mae double, best boolean")


def predict(model: PipelineModel, rows: DataFrame, key: str = "order_id") -> DataFrame:
    """One prediction per input row; unseen labels and null features still get one."""
    return model.transform(rows).select(key, F.col("prediction").cast("double").alias("prediction"))


def folder_size(spark, path: str) -> int:
    """Bytes under a folder on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def prediction_mismatches(a: PipelineModel, b: PipelineModel, rows: DataFrame) -> tuple[int, int]:
    """(rows scored, rows whose two predictions differ exactly), scoring each row once with each model."""
    first = a.transform(rows).select(*rows.columns, F.col("prediction").alias("_p1"))
    second = b.transform(first).select("_p1", F.col("prediction").alias("_p2"))
    same = F.col("_p1").eqNullSafe(F.col("_p2"))
    m = second.agg(F.count(F.lit(1)).alias("checked"), F.count_if(~same).alias("mismatches")).first()
    return m["checked"], m["mismatches"]


def assert_same_predictions(a: PipelineModel, b: PipelineModel, rows: DataFrame) -> tuple[int, int]:
    checked, mismatches = prediction_mismatches(a, b, rows)
    if mismatches:
        raise AssertionError(f"reloaded model differs on {mismatches} of {checked} rows")
    return checked, mismatches


def save_and_reload(model: PipelineModel, path: str, rows: DataFrame) -> DataFrame:
    """Save the model as one unit, reload it and score ``rows`` with both.

    Raises AssertionError when any prediction differs; a failed save raises.
    """
    spark = rows.sparkSession
    model.save(path)
    reloaded = PipelineModel.load(path)
    checked, mismatches = assert_same_predictions(model, reloaded, rows)
    size = folder_size(spark, path)
    return spark.createDataFrame(
        [(size, checked, mismatches, mismatches == 0)],
        "size_bytes bigint, checked_rows bigint, mismatches bigint, reload_ok boolean",
    )


def describe_prep(prep: PipelineModel, spark) -> DataFrame:
    """What a fitted preparation learned: per input column its kind, fill value, scaling and levels."""
    imputer, _, scaler, indexer, encoder, _ = prep.stages
    medians = imputer.surrogateDF.first()
    rows = []
    for i, c in enumerate(NUMERIC_FEATURES):
        rows.append((c, "numeric", float(medians[c]), float(scaler.mean[i]), float(scaler.std[i]), None, 1))
    sizes = encoder.categorySizes
    for i, c in enumerate(CATEGORICAL_FEATURES):
        labels = indexer.labelsArray[i]
        rows.append((c, "categorical", None, None, None, len(labels), int(sizes[i]) - 1))
    return spark.createDataFrame(
        rows,
        "feature string, kind string, fill_value double, scale_mean double, scale_std double, "
        "levels bigint, vector_slots int",
    )
