"""Classifiers that predict from the clinical tables whether a patient has a given disease.

Every fifth patient ID is held out for testing, and models are fitted on the rest. To avoid target
leakage, no feature is derived from a link to the target disease.
"""

from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    log1p,
    size,
    trim,
    upper,
    when,
    year,
)

from loadwright.operators.aggregations import exceeds_threshold
from loadwright.operators.joins import join_dimension
from loadwright.plans.clinical.links import (
    CATARACT,
    read_diseases,
    read_links,
    read_patients,
)
from loadwright.plans.training.verdicts import ACCURACY_THRESHOLD
from loadwright.session import run_concurrently
from loadwright.sinks.folders import publish
from loadwright.storage import materialize, resolve_output_path

HOLDOUT_MODULUS = 5


def build_labelled_patients(
    spark: SparkSession, data_dir: str, disease: str = CATARACT
) -> DataFrame:
    """Return each patient's `held_out` flag, `label` and feature array `traits`, all non-null."""
    targets = read_diseases(spark, data_dir).select(
        "disease_id", col("disease_name").eqNullSafe(disease).alias("target")
    )
    links = read_links(spark, data_dir).select("patient_id", "disease_id")
    histories = (
        join_dimension(links, targets, "disease_id", "inner")
        .groupBy("patient_id")
        .agg(
            bool_or("target").alias("label"),
            size(collect_set(when(~col("target"), col("disease_id")))).alias("others"),
        )
    )
    # Centre numeric features on a typical value so that imputing nulls with 0 is neutral.
    features = [
        year("birth_date") - 1970,
        isnull("birth_date"),
        upper(trim("sex")) == "F",
        col("insured"),
        col("weight_kg") - 70,
        log1p("others"),
    ]
    imputed_features = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    ]
    return (
        read_patients(spark, data_dir, "birth_date", "sex", "insured", "weight_kg")
        .join(histories, "patient_id", "left")
        .select(
            "patient_id",
            (col("patient_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            coalesce("label", lit(False)).alias("label"),
            array(*imputed_features).alias("traits"),
        )
    )


def cataract_risk_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    disease: str = CATARACT,
) -> DataFrame:
    """Fit and save a logistic regression, then score every patient with the saved model.

    Fitting requires both classes in the training set. Otherwise no model is saved, and the score
    is the only label present, or 0.5 if the training set is empty.
    """
    patients = _prepare_ml_dataset(build_labelled_patients(spark, data_dir, disease))
    train_df = patients.filter("not held_out")
    label_counts = _count_labels(train_df)
    if len(label_counts) < 2:
        score = lit(float(next(iter(label_counts), 0.5)))
    else:
        path = f"{resolve_output_path(spark, out_dir)}/risk_model"
        patients = _fit_and_store(
            _build_logistic_regression(), train_df, path
        ).transform(patients)
        score = vector_to_array(col("probability"))[1]
    return patients.select("patient_id", "held_out", "label", score.alias("score"))


def three_model_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    disease: str = CATARACT,
) -> DataFrame:
    """Train three classifiers concurrently and evaluate them against the accuracy threshold.

    The models and their test set predictions are saved, and accuracy is computed from the saved
    predictions. If the training set has a single class, it is predicted without fitting any model.
    """
    output_path = resolve_output_path(spark, out_dir)
    estimators = {
        "model_a": _build_logistic_regression(),
        "model_b": DecisionTreeClassifier(
            labelCol="answer", maxDepth=4, minInstancesPerNode=20, seed=0
        ),
        "model_c": NaiveBayes(labelCol="answer", modelType="gaussian"),
    }
    patients = _prepare_ml_dataset(build_labelled_patients(spark, data_dir, disease))
    train_df = patients.filter("not held_out")
    test_df = patients.filter("held_out")
    label_counts = _count_labels(train_df)
    if len(label_counts) < 2:
        constant_prediction = lit(next(iter(label_counts), None)).cast("boolean")
        test_df = test_df.withColumns(dict.fromkeys(estimators, constant_prediction))
    else:
        fit_tasks = [
            partial(_fit_and_store, estimator, train_df, f"{output_path}/models/{name}")
            for name, estimator in estimators.items()
        ]
        for name, model in zip(estimators, run_concurrently(spark, *fit_tasks)):
            prediction = (col("prediction") == 1).alias(name)
            test_df = model.transform(test_df).select(*test_df.columns, prediction)
    predictions = publish(
        test_df.select("patient_id", "label", *estimators), f"{output_path}/predictions"
    )
    return _compute_accuracies(
        predictions, list(estimators), sum(label_counts.values())
    )


def _prepare_ml_dataset(patients: DataFrame) -> DataFrame:
    """Materialize the patients for reuse and add MLlib `features` and label (`answer`) columns."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return materialize(patients).select(
        "*",
        array_to_vector(col("traits")).alias("features"),
        col("label").cast("double").alias("answer", metadata=label_metadata),
    )


def _count_labels(training: DataFrame) -> dict[bool, int]:
    return dict(training.groupBy("label").count().collect())


def _build_logistic_regression() -> LogisticRegression:
    return LogisticRegression(labelCol="answer", regParam=1e-4, maxIter=30, tol=1e-4)


def _fit_and_store(estimator: Estimator, training: DataFrame, path: str) -> Model:
    """Fit and save a model, then return the reloaded copy.

    A freshly fitted model references the Spark session, which cannot be serialized into tasks.
    """
    model = estimator.fit(training)
    model.write().overwrite().save(path)
    return type(model).load(path)


def _compute_accuracies(
    predictions: DataFrame, models: list[str], train_rows: int
) -> DataFrame:
    metrics = predictions.agg(
        lit(train_rows).cast("bigint").alias("train_rows"),
        count("*").alias("test_rows"),
        count_if("label").alias("test_positives"),
        *[avg((col(name) == col("label")).cast("int")).alias(name) for name in models],
    )
    verdict = when(
        exceeds_threshold(greatest(*models), ACCURACY_THRESHOLD), "accurate"
    ).otherwise("inaccurate")
    count_columns = ["train_rows", "test_rows", "test_positives"]
    return (
        metrics.withColumn("verdict", verdict)
        .unpivot([*count_columns, "verdict"], models, "model", "accuracy")
        .select("model", *count_columns, "accuracy", "verdict")
    )
