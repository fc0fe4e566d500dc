"""One-vs-rest logistic surcharge models: fitting, scoring, loss and gradient.

A model is a small table with one row per class: class_index (1, 2, 3 gives
the class order and breaks ties), surcharge_class, intercept and weights for
(lon, lat, hours). Scoring inlines the weights as literals, so it is a single
projection over the trips: no join, no shuffle, whole-stage codegen.

Fitting uses Spark ML's L-BFGS logistic regression without intercept or
penalty. The three one-vs-rest fits share one cached table that carries a
target column per class and run concurrently from driver threads; each fit is
a sequence of distributed gradient aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from zonecast.functions.logistic import best_class, linear_margin, logistic_loss, sigmoid

FEATURES = ("lon", "lat", "hours")
# Surcharge classes in class_index order 1, 2, 3.
CLASSES = (0.3, 0.0, -0.3)


@dataclass(frozen=True)
class ClassWeights:
    """One class of a one-vs-rest model."""

    class_index: int
    surcharge_class: float
    intercept: float
    weights: tuple[float, ...]


def model_rows(model: DataFrame) -> list[ClassWeights]:
    """Collect a model table (a few rows) ordered by class_index."""
    rows = model.select("class_index", "surcharge_class", "intercept", "weights").orderBy("class_index").collect()
    return [
        ClassWeights(int(r["class_index"]), float(r["surcharge_class"]), float(r["intercept"]), tuple(float(w) for w in r["weights"]))
        for r in rows
    ]


def named_model(weights: DataFrame, model_name: str) -> DataFrame:
    """The rows of one model in a table of several (column ``model_name``)."""
    return weights.where(F.col("model_name") == F.lit(model_name)).select(
        "class_index", "surcharge_class", "intercept", "weights"
    )


def model_frame(spark: SparkSession, classes: Sequence[ClassWeights]) -> DataFrame:
    """A model table from class rows."""
    rows = [(c.class_index, c.surcharge_class, c.intercept, list(c.weights)) for c in classes]
    return spark.createDataFrame(rows, "class_index int, surcharge_class double, intercept double, weights array<double>")


def margin(c: ClassWeights, features: Sequence[str] = FEATURES):
    """intercept + w1*lon + w2*lat + w3*hours for one class, summed left to right."""
    return linear_margin(c.intercept, c.weights, features)


def with_margins(df: DataFrame, model: Sequence[ClassWeights], features: Sequence[str] = FEATURES) -> DataFrame:
    """Add margin_<class_index> for every class of the model."""
    return df.select("*", *[margin(c, features).alias(f"margin_{c.class_index}") for c in model])


def predict_class(df: DataFrame, model: Sequence[ClassWeights], features: Sequence[str] = FEATURES, name: str = "predicted") -> DataFrame:
    """Add the class with the highest margin (earliest class_index on ties).

    A null feature gives null margins and a null prediction.
    """
    ordered = sorted(model, key=lambda c: c.class_index)
    margins = [margin(c, features) for c in ordered]
    return df.withColumn(name, best_class(margins, [c.surcharge_class for c in ordered]))


def predict_binary(df: DataFrame, c: ClassWeights, features: Sequence[str] = FEATURES, name: str = "predicted") -> DataFrame:
    """1.0 when the sigmoid is at least one half (margin >= 0), else 0.0."""
    return df.withColumn(name, (margin(c, features) >= F.lit(0.0)).cast("double"))


def loss_and_gradient(
    rows: DataFrame,
    intercept: float,
    weights: Sequence[float],
    target: str = "target",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """One aggregation: n_rows, mean log loss and summed gradient at one theta.

    Columns: n_rows, log_loss, g_intercept, g_<feature>... The gradient of the
    summed loss is sum((sigmoid(m) - y) * x), with x = 1 for the intercept.
    """
    m = linear_margin(intercept, weights, features)
    resid = sigmoid(m) - F.col(target)
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(logistic_loss(m, target)).alias("log_loss"),
        F.sum(resid).alias("g_intercept"),
        *[F.sum(resid * F.col(x)).alias(f"g_{x}") for x in features],
    )


def class_targets(features: DataFrame, classes: Sequence[float] = CLASSES, label: str = "label") -> DataFrame:
    """Complete rows (label, lon, lat present) with one 0/1 target per class."""
    complete = features.where(F.col(label).isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return complete.select(
        "*", *[(F.col(label) == F.lit(float(c))).cast("double").alias(f"target_{i + 1}") for i, c in enumerate(classes)]
    )


@dataclass
class BinaryFit:
    """A fitted class: weights plus mean log loss and accuracy on the fit rows."""

    class_index: int
    surcharge_class: float
    weights: tuple[float, ...]
    log_loss: float
    accuracy_pct: float
    n_rows: int


def _fit_one(vectors: DataFrame, target: str, max_iter: int, tol: float) -> tuple[float, ...]:
    from pyspark.ml.classification import LogisticRegression

    lr = LogisticRegression(
        featuresCol="features",
        labelCol=target,
        family="binomial",
        fitIntercept=False,
        regParam=0.0,
        # Without a penalty the minimum does not depend on feature scaling, and
        # standardising would force a zero weight on a constant feature column.
        standardization=False,
        maxIter=max_iter,
        tol=tol,
    )
    return tuple(float(w) for w in lr.fit(vectors).coefficients.toArray())


def fit_one_vs_rest(
    features: DataFrame,
    classes: Sequence[float] = CLASSES,
    label: str = "label",
    max_iter: int = 100,
    tol: float = 1e-6,
) -> list[BinaryFit]:
    """Fit one binary model per class (no intercept, no penalty) on complete rows.

    ``features`` has label, lon, lat, hours (one row per trip). Returns the
    weights with the mean log loss and accuracy of each class on the rows.
    """
    from pyspark.ml.feature import VectorAssembler

    targets = class_targets(features, classes, label)
    vectors = (
        VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        .transform(targets)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        with ThreadPoolExecutor(max_workers=max(len(classes), 1)) as pool:
            futures = [pool.submit(_fit_one, vectors, f"target_{i + 1}", max_iter, tol) for i in range(len(classes))]
            weights = [f.result() for f in futures]
        fits = []
        metrics = vectors.agg(
            F.count(F.lit(1)).alias("n"),
            *[
                F.avg(logistic_loss(linear_margin(0.0, w, FEATURES), f"target_{i + 1}")).alias(f"loss_{i + 1}")
                for i, w in enumerate(weights)
            ],
            *[
                F.avg(
                    ((linear_margin(0.0, w, FEATURES) >= F.lit(0.0)) == (F.col(f"target_{i + 1}") == F.lit(1.0))).cast("double")
                ).alias(f"acc_{i + 1}")
                for i, w in enumerate(weights)
            ],
        ).first()
        for i, (c, w) in enumerate(zip(classes, weights)):
            fits.append(
                BinaryFit(i + 1, float(c), w, float(metrics[f"loss_{i + 1}"]), 100.0 * float(metrics[f"acc_{i + 1}"]), int(metrics["n"]))
            )
        return fits
    finally:
        vectors.unpersist()


def fits_as_model(fits: Sequence[BinaryFit]) -> list[ClassWeights]:
    """The model rows (intercept 0) of fitted classes."""
    return [ClassWeights(f.class_index, f.surcharge_class, 0.0, f.weights) for f in fits]


def fit_gradient_descent(
    rows: DataFrame,
    start: Sequence[float] = (3.0, 0.02, 0.02, 0.02),
    step: float = 0.0001,
    rounds: int = 10,
    target: str = "target",
) -> list[tuple[int, tuple[float, ...], float]]:
    """Full-batch gradient descent with intercept; (round, theta, log_loss) per round.

    theta = (intercept, w_lon, w_lat, w_hours). Each round is one distributed
    aggregation that yields the loss at the current theta and the summed
    gradient, and all components move at once: theta -= (step / m) * gradient.
    """
    cached = rows.select(target, *FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        theta = tuple(float(t) for t in start)
        out = []
        for r in range(rounds + 1):
            agg = loss_and_gradient(cached, theta[0], theta[1:], target).first()
            out.append((r, theta, float(agg["log_loss"])))
            if r == rounds:
                break
            m = int(agg["n_rows"])
            grad = (agg["g_intercept"],) + tuple(agg[f"g_{x}"] for x in FEATURES)
            theta = tuple(t - (step / m) * float(g) for t, g in zip(theta, grad))
        return out
    finally:
        cached.unpersist()
