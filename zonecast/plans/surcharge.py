"""Surcharge jobs: fit one-vs-rest logistic models, score trips, measure accuracy.

Labelled trips come from ``surcharge_train_trips`` (fitting) and
``surcharge_test_trips`` (scoring); given models from ``surcharge_weights``.
Rows are one per trip_id with a parsed pickup time; features are pickup
longitude, latitude and fractional hour, in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from zonecast.functions.logistic import logistic_loss, sigmoid
from zonecast.functions.time import parse_trip_time, time_slot
from zonecast.operators import logistic
from zonecast.operators.features import binarize_label, one_per_trip, surcharge_features as _features
from zonecast.sources.sinks import load_model, save_model, write_prediction_lines
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import fingerprint, work_path

TRAIN = "surcharge_train_trips"
TEST = "surcharge_test_trips"
WEIGHTS = "surcharge_weights"


def _model(spark: SparkSession, data_dir: str, model_name: str) -> list[logistic.ClassWeights]:
    rows = logistic.model_rows(logistic.named_model(read_table(spark, data_dir, WEIGHTS), model_name))
    if not rows:
        raise ValueError(f"no model named {model_name!r}")
    return rows


def surcharge_features(spark: SparkSession, data_dir: str, table: str = TRAIN) -> DataFrame:
    """trip_id, label, lon, lat, hours of a labelled trip file, one row per trip."""
    return _features(read_table(spark, data_dir, table))


def binarize_surcharge(spark: SparkSession, data_dir: str, target_class: float = 0.3) -> DataFrame:
    """trip_id, target (1.0 for the class, else 0.0), lon, lat, hours of complete rows."""
    return binarize_label(surcharge_features(spark, data_dir), target_class)


# ---------------------------------------------------------------- fitting


def model_store(spark: SparkSession, data_dir: str, name: str = "fitted") -> str:
    """Folder where a model fitted on a data folder's training file is stored."""
    return work_path(spark, "surcharge_models", fingerprint(data_dir.rstrip("/"), name))


def fit_binary(spark: SparkSession, data_dir: str, target_class: float = 0.3) -> DataFrame:
    """One binary model, the class against the rest: w_lon, w_lat, w_hours, log_loss, accuracy_pct."""
    fit = logistic.fit_one_vs_rest(surcharge_features(spark, data_dir), classes=(target_class,))[0]
    row = (*fit.weights, fit.log_loss, fit.accuracy_pct)
    return spark.createDataFrame([row], "w_lon double, w_lat double, w_hours double, log_loss double, accuracy_pct double")


def _fit_and_store(spark: SparkSession, data_dir: str) -> tuple[list[logistic.BinaryFit], str]:
    fits = logistic.fit_one_vs_rest(surcharge_features(spark, data_dir))
    path = model_store(spark, data_dir)
    save_model(logistic.model_frame(spark, logistic.fits_as_model(fits)), path)
    return fits, path


def fit_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store one model per class; class_index, surcharge_class, intercept, weights, log_loss."""
    fits, _ = _fit_and_store(spark, data_dir)
    rows = [(f.class_index, f.surcharge_class, 0.0, list(f.weights), f.log_loss) for f in fits]
    return spark.createDataFrame(
        rows, "class_index int, surcharge_class double, intercept double, weights array<double>, log_loss double"
    )


def train_surcharge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the one-vs-rest model; per class weights, log loss and training accuracy."""
    fits, _ = _fit_and_store(spark, data_dir)
    rows = [(f.class_index, f.surcharge_class, *f.weights, f.log_loss, f.accuracy_pct) for f in fits]
    return spark.createDataFrame(
        rows,
        "class_index int, surcharge_class double, w_lon double, w_lat double, w_hours double, "
        "log_loss double, accuracy_pct double",
    )


def fit_gradient_descent(spark: SparkSession, data_dir: str, target_class: float = 0.3, rounds: int = 10) -> DataFrame:
    """Ten rounds of full-batch gradient descent with intercept, loss after each."""
    rows = binarize_surcharge(spark, data_dir, target_class)
    hist = logistic.fit_gradient_descent(rows, rounds=rounds)
    out = [(r, *theta, loss) for r, theta, loss in hist]
    return spark.createDataFrame(
        out, "round int, intercept double, w_lon double, w_lat double, w_hours double, log_loss double"
    )


# ---------------------------------------------------------------- given models on training rows


def predict_binary(spark: SparkSession, data_dir: str, model_name: str = "no_intercept_v1", class_index: int = 1) -> DataFrame:
    """trip_id, target, predicted (margin >= 0) for one class of a given model."""
    c = next(c for c in _model(spark, data_dir, model_name) if c.class_index == class_index)
    rows = binarize_surcharge(spark, data_dir, c.surcharge_class)
    return logistic.predict_binary(rows, c).select("trip_id", "target", "predicted")


def training_error(spark: SparkSession, data_dir: str, model_name: str = "no_intercept_v2", class_index: int = 1) -> DataFrame:
    """n_rows, n_wrong, error (a fraction) of one binary model on the training rows."""
    pred = predict_binary(spark, data_dir, model_name, class_index)
    wrong = (F.col("predicted") != F.col("target")).cast("long")
    return pred.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(wrong), F.lit(0)).alias("n_wrong")).select(
        "n_rows", "n_wrong", F.when(F.col("n_rows") > 0, F.col("n_wrong") / F.col("n_rows")).alias("error")
    )


def _per_class(spark: SparkSession, data_dir: str, model_name: str) -> tuple[list[logistic.ClassWeights], DataFrame]:
    model = _model(spark, data_dir, model_name)
    rows = logistic.class_targets(surcharge_features(spark, data_dir), [c.surcharge_class for c in model])
    return model, rows


def per_class_accuracy(spark: SparkSession, data_dir: str, model_name: str = "no_intercept_v1") -> DataFrame:
    """Per class: rows where (margin >= 0) equals (label = class), one pass for all classes."""
    model, rows = _per_class(spark, data_dir, model_name)
    right = [
        F.sum(((logistic.margin(c) >= F.lit(0.0)) == (F.col(f"target_{i + 1}") == F.lit(1.0))).cast("long")).alias(f"r{i}")
        for i, c in enumerate(model)
    ]
    agg = rows.agg(F.count(F.lit(1)).alias("m"), *right).first()
    m = int(agg["m"])
    out = [
        (c.class_index, c.surcharge_class, int(agg[f"r{i}"] or 0), (100.0 * int(agg[f"r{i}"] or 0) / m) if m else None)
        for i, c in enumerate(model)
    ]
    return spark.createDataFrame(out, "class_index int, surcharge_class double, n_right bigint, accuracy_pct double")


def _loss_grad(spark: SparkSession, data_dir: str, model_name: str) -> tuple[list[logistic.ClassWeights], dict]:
    model, rows = _per_class(spark, data_dir, model_name)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(model):
        m = logistic.margin(c)
        y = F.col(f"target_{i + 1}")
        resid = sigmoid(m) - y
        aggs += [
            F.avg(logistic_loss(m, y)).alias(f"loss_{i}"),
            F.sum(resid).alias(f"gi_{i}"),
            F.sum(resid * F.col("lon")).alias(f"glon_{i}"),
            F.sum(resid * F.col("lat")).alias(f"glat_{i}"),
            F.sum(resid * F.col("hours")).alias(f"gh_{i}"),
        ]
    return model, rows.agg(*aggs).first().asDict()


def log_loss(spark: SparkSession, data_dir: str, model_name: str = "with_intercept_v1") -> DataFrame:
    """Mean binary cross-entropy of each class of a given model on the training rows."""
    model, a = _loss_grad(spark, data_dir, model_name)
    out = [(c.class_index, c.surcharge_class, int(a["n"]), a[f"loss_{i}"]) for i, c in enumerate(model)]
    return spark.createDataFrame(out, "class_index int, surcharge_class double, n_rows bigint, log_loss double")


def loss_gradient(spark: SparkSession, data_dir: str, model_name: str = "with_intercept_v1") -> DataFrame:
    """Summed loss gradient for intercept, lon, lat, hours, per class of a given model."""
    model, a = _loss_grad(spark, data_dir, model_name)
    out = [
        (c.class_index, a[f"gi_{i}"] or 0.0, a[f"glon_{i}"] or 0.0, a[f"glat_{i}"] or 0.0, a[f"gh_{i}"] or 0.0)
        for i, c in enumerate(model)
    ]
    return spark.createDataFrame(out, "class_index int, g_intercept double, g_lon double, g_lat double, g_hours double")


# ---------------------------------------------------------------- scoring the test file


def scored_rows(rows: DataFrame, model: list[logistic.ClassWeights]) -> DataFrame:
    """trip_id, actual, predicted, correct for surcharge feature rows."""
    pred = logistic.predict_class(rows, model)
    correct = F.coalesce(F.col("label") == F.col("predicted"), F.lit(False))
    return pred.select("trip_id", F.col("label").alias("actual"), "predicted", correct.alias("correct"))


def _scored(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    return scored_rows(surcharge_features(spark, data_dir, TEST), _model(spark, data_dir, model_name))


def predict_class(spark: SparkSession, data_dir: str, model_name: str = "with_intercept_v1") -> DataFrame:
    """trip_id, margin per class and the predicted class of each test trip."""
    model = _model(spark, data_dir, model_name)
    rows = logistic.with_margins(surcharge_features(spark, data_dir, TEST), model)
    rows = logistic.predict_class(rows, model)
    return rows.select("trip_id", *[f"margin_{c.class_index}" for c in model], "predicted")


def prediction_lines_path(spark: SparkSession, data_dir: str, model_name: str) -> str:
    return work_path(spark, "prediction_lines", fingerprint(data_dir.rstrip("/"), model_name))


def score_surcharge(spark: SparkSession, data_dir: str, model_name: str = "no_intercept_v1", output: str | None = None) -> DataFrame:
    """Score the test file with a given model and write '[actual, predicted]' lines.

    Returns trip_id, actual, predicted, correct, and writes the accuracy
    report (n_rows, n_correct, accuracy_pct) to ``<output>_accuracy``.
    ``output`` defaults to a folder under the work folder.
    """
    scored = _scored(spark, data_dir, model_name).persist(StorageLevel.MEMORY_AND_DISK)
    path = output or prediction_lines_path(spark, data_dir, model_name)
    write_prediction_lines(scored, path)
    accuracy(scored).coalesce(1).write.mode("overwrite").parquet(f"{path}_accuracy")
    return scored


def write_predictions(spark: SparkSession, data_dir: str, model_name: str = "no_intercept_v1", output: str | None = None) -> DataFrame:
    """Write the prediction lines as a text folder; returns trip_id, line."""
    scored = _scored(spark, data_dir, model_name)
    return write_prediction_lines(scored, output or prediction_lines_path(spark, data_dir, model_name))


def accuracy(scored: DataFrame) -> DataFrame:
    """n_rows, n_correct, accuracy_pct of scored rows (null predictions are wrong)."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.col("correct").cast("long")), F.lit(0)).alias("n_correct"),
    ).select(
        "n_rows",
        "n_correct",
        F.when(F.col("n_rows") > 0, F.lit(100.0) * F.col("n_correct") / F.col("n_rows")).alias("accuracy_pct"),
    )


def class_accuracy(spark: SparkSession, data_dir: str, model_name: str = "no_intercept_v1") -> DataFrame:
    """Overall accuracy of a given model on the test file."""
    return accuracy(_scored(spark, data_dir, model_name))


def surcharge_confusion_matrix(spark: SparkSession, data_dir: str, model_name: str = "no_intercept_v1") -> DataFrame:
    """Scored test rows counted by (actual, predicted); nulls form their own groups."""
    return _scored(spark, data_dir, model_name).groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n_rows"))


def surcharge_accuracy_by_slot(spark: SparkSession, data_dir: str, model_name: str = "no_intercept_v1") -> DataFrame:
    """Accuracy of a given model on the test file per two-hour pickup slot."""
    raw = read_table(spark, data_dir, TEST)
    ts = parse_trip_time("lpep_pickup_datetime")
    rows = one_per_trip(
        raw.select(
            "trip_id",
            F.col("improvement_surcharge").alias("label"),
            F.col("pickup_longitude").alias("lon"),
            F.col("pickup_latitude").alias("lat"),
            ts.alias("pickup_ts"),
        ).where(F.col("pickup_ts").isNotNull())
    ).select(
        "trip_id", "label", "lon", "lat",
        (F.hour("pickup_ts") + F.minute("pickup_ts") / F.lit(60.0)).alias("hours"),
        time_slot("pickup_ts").alias("slot"),
    )
    model = _model(spark, data_dir, model_name)
    pred = logistic.predict_class(rows, model)
    correct = F.coalesce(F.col("label") == F.col("predicted"), F.lit(False)).cast("long")
    return pred.groupBy("slot").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(correct).alias("n_correct")).select(
        "slot", "n_rows", "n_correct", (F.lit(100.0) * F.col("n_correct") / F.col("n_rows")).alias("accuracy_pct")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every given model on the test file: accuracy and predicted class counts.

    All models are applied in one projection and unpivoted, so the test rows
    are read once however many models there are.
    """
    weights = read_table(spark, data_dir, WEIGHTS)
    names = sorted(r[0] for r in weights.select("model_name").distinct().collect())
    rows = surcharge_features(spark, data_dir, TEST)
    preds = []
    for i, name in enumerate(names):
        model = logistic.model_rows(logistic.named_model(weights, name))
        rows = logistic.predict_class(rows, model, name=f"p{i}")
        preds.append((name, f"p{i}"))
    stacked = rows.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(n).alias("model_name"), F.col(c).alias("predicted")) for n, c in preds])).alias("m"),
    ).select("label", "m.model_name", "m.predicted")
    ok = F.coalesce(F.col("label") == F.col("predicted"), F.lit(False)).cast("long")
    return stacked.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.lit(100.0) * F.sum(ok) / F.count(F.lit(1))).alias("accuracy_pct"),
        F.sum((F.col("predicted") == F.lit(0.3)).cast("long")).alias("n_pred_pos"),
        F.sum((F.col("predicted") == F.lit(0.0)).cast("long")).alias("n_pred_zero"),
        F.sum((F.col("predicted") == F.lit(-0.3)).cast("long")).alias("n_pred_neg"),
    ).select(
        "model_name",
        "n_rows",
        "accuracy_pct",
        F.coalesce("n_pred_pos", F.lit(0)).cast("bigint").alias("n_pred_pos"),
        F.coalesce("n_pred_zero", F.lit(0)).cast("bigint").alias("n_pred_zero"),
        F.coalesce("n_pred_neg", F.lit(0)).cast("bigint").alias("n_pred_neg"),
    )


def save_and_load_model(spark: SparkSession, data_dir: str, model_name: str = "no_intercept_v1") -> DataFrame:
    """Write one given model to storage and read it back unchanged."""
    model = logistic.named_model(read_table(spark, data_dir, WEIGHTS), model_name)
    path = work_path(spark, "saved_models", fingerprint(data_dir.rstrip("/"), model_name))
    save_model(model, path)
    return load_model(spark, path)


def train_then_score_surcharge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store, reload and score: per class n_actual, n_predicted and overall accuracy."""
    _, path = _fit_and_store(spark, data_dir)
    model = logistic.model_rows(load_model(spark, path))
    scored = scored_rows(surcharge_features(spark, data_dir, TEST), model)
    write_prediction_lines(scored, f"{path}_predictions")
    per = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.col("correct").cast("long")), F.lit(0)).alias("ok"),
        *[F.sum((F.col("actual") == F.lit(c.surcharge_class)).cast("long")).alias(f"a{i}") for i, c in enumerate(model)],
        *[F.sum((F.col("predicted") == F.lit(c.surcharge_class)).cast("long")).alias(f"p{i}") for i, c in enumerate(model)],
    ).first()
    n = int(per["n"])
    acc = 100.0 * int(per["ok"]) / n if n else None
    out = [(c.surcharge_class, int(per[f"a{i}"] or 0), int(per[f"p{i}"] or 0), acc) for i, c in enumerate(model)]
    return spark.createDataFrame(out, "surcharge_class double, n_actual bigint, n_predicted bigint, accuracy_pct double")


def surcharge_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label value (null its own group) among each file's distinct trips."""
    parts = []
    for table in ("trip_records", TRAIN, TEST):
        trips = one_per_trip(read_table(spark, data_dir, table).select("trip_id", "improvement_surcharge"))
        parts.append(trips.select(F.lit(table).alias("source"), F.col("improvement_surcharge").alias("label")))
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    from pyspark.sql import Window

    counts = allrows.groupBy("source", "label").agg(F.count(F.lit(1)).alias("n_trips"))
    return counts.select(
        "source", "label", "n_trips", (F.col("n_trips") / F.sum("n_trips").over(Window.partitionBy("source"))).alias("share")
    )



def surcharge_margin_histogram(
    spark: SparkSession, data_dir: str, model_name: str = "no_intercept_v1", width: float = 0.25, output: str | None = None
) -> DataFrame:
    """How clearly a model decides: test trips by the gap between their best and second-best margin.

    gap_from is the lower end of a bin ``width`` wide; trips without margins
    form a group with a null gap_from. Small gaps that are often wrong show
    where the model needs other features. Every trip's gap is written to
    ``output``, by default a folder under the work folder.
    """
    model = _model(spark, data_dir, model_name)
    rows = logistic.predict_class(logistic.with_margins(surcharge_features(spark, data_dir, TEST), model), model)
    best = F.sort_array(F.array(*[F.col(f"margin_{c.class_index}") for c in model]), asc=False)
    scored = rows.select(
        "trip_id",
        (F.get(best, 0) - F.get(best, 1)).alias("gap"),
        F.coalesce(F.col("label") == F.col("predicted"), F.lit(False)).alias("correct"),
    )
    path = output or work_path(spark, "surcharge_margin_gaps", fingerprint(data_dir.rstrip("/"), model_name))
    scored.write.mode("overwrite").parquet(path)
    gap_from = (F.floor(F.col("gap") / F.lit(width)) * F.lit(width)).cast("double").alias("gap_from")
    return spark.read.parquet(path).groupBy(gap_from).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("correct").cast("long")).alias("n_correct")
    )


def repair_surcharge_labels(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Restore missing and mis-keyed labels of the training trips from the parts of the fare.

    implied is what the total leaves for the surcharge. It becomes the label
    where the recorded value is null or no surcharge class and the implied one
    is. A recorded class is never changed. The training table with the repaired
    labels is written to ``output``, by default a folder under the work folder.
    """
    trips = one_per_trip(read_table(spark, data_dir, TRAIN))
    known = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")
    rest = F.col("total_amount") - F.coalesce("ehail_fee", F.lit(0.0))
    for part in known:
        rest = rest - F.col(part)
    # Adding 0.0 turns a rounded -0.0 into 0.0.
    implied = F.round(rest, 2) + F.lit(0.0)
    classes = [float(c) for c in logistic.CLASSES]
    wrong = ~F.coalesce(F.col("improvement_surcharge").isin(classes), F.lit(False))
    repaired = wrong & F.coalesce(F.col("implied").isin(classes), F.lit(False))
    rows = trips.withColumn("implied", implied).withColumn("repaired", repaired)
    rows = rows.withColumn("label", F.when(F.col("repaired"), F.col("implied")).otherwise(F.col("improvement_surcharge")))
    path = output or work_path(spark, "surcharge_training_repaired", fingerprint(data_dir.rstrip("/")))
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        "trip_id", F.col("improvement_surcharge").alias("recorded"), "implied", "label", "repaired"
    )


def surcharge_calibration(spark: SparkSession, data_dir: str, model_name: str = "no_intercept_v1", bins: int = 10) -> DataFrame:
    """Per class of a given model: predicted probability against observed rate, by bin.

    Test rows with a label and both coordinates are scored with each class's
    sigmoid(margin); bin = floor(probability * bins), the top edge in the last
    bin. One row per (class_index, bin) that occurs: n_rows, mean_predicted
    and observed_rate (share of rows whose label is the class). A calibrated
    model has mean_predicted close to observed_rate in every bin.
    """
    model = _model(spark, data_dir, model_name)
    rows = logistic.class_targets(surcharge_features(spark, data_dir, TEST), [c.surcharge_class for c in model])
    per_class = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c.class_index).alias("class_index"),
                    sigmoid(logistic.margin(c)).alias("p"),
                    F.col(f"target_{i + 1}").alias("y"),
                )
                for i, c in enumerate(model)
            ]
        )
    )
    long = rows.select(per_class.alias("c")).select("c.class_index", "c.p", "c.y")
    b = F.least(F.floor(F.col("p") * F.lit(bins)).cast("int"), F.lit(bins - 1)).alias("bin")
    return long.groupBy("class_index", b).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("p").alias("mean_predicted"),
        F.avg("y").alias("observed_rate"),
    )
