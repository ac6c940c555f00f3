"""A classifier that predicts whether a station sells AdBlue."""

import logging
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import fold
from forecourt.operators.frames import filter_not_null, union_all
from forecourt.operators.skew import skew_aware_join
from forecourt.session import run_concurrently
from forecourt.sources.feed import read_feed
from forecourt.sources.stations import read_register
from forecourt.workspace import resolve_output_folder, materialize, write_parquet

log = logging.getLogger(__name__)

FUEL_CODES = ("U91", "E10", "P95", "P98", "DL", "PDL", "LPG", "E85", "B20")
NUM_FOLDS = 5
NUM_HASHED_FEATURES = 2**14
# L2 penalty weight. It is divided by the number of training stations, so it weakens as the training set grows.
REGULARIZATION_STRENGTH = 4


def with_station_tokens(stations: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``tokens``: the station's brand, the words of its address and the fuels reported under its name."""
    reported_fuels = reports.select(
        F.col("station_name").alias("name"), F.trim("fuel_code").alias("fuel_code")
    )
    fuel_flags = reported_fuels.groupBy("name").agg(
        *(F.bool_or(F.col("fuel_code") == code).alias(code) for code in FUEL_CODES)
    )
    token_groups = F.array(
        F.array(F.concat_ws(":", F.lit("brand"), fold("brand"))),
        F.regexp_extract_all(F.lower("address"), F.lit(r"\p{L}+"), 0),
        *(F.when(F.col(code), F.lit([f"fuel:{code}"])) for code in FUEL_CODES),
    )
    tokens = F.flatten(F.array_compact(token_groups))
    return skew_aware_join(stations, materialize(fuel_flags, "fuels"), "name").select(
        *stations.columns, tokens.alias("tokens")
    )


def adblue_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the probability that each station sells AdBlue.

    Stations are assigned to folds by a hash of their code. Each fold is scored by a logistic regression trained on
    the labelled stations of the other folds, which prevents label leakage. The models are saved under ``models``,
    and the area under the ROC curve for the labelled stations is written to ``evaluation``.
    """
    folder = resolve_output_folder(spark, output_dir, "adblue")
    stations = with_station_tokens(
        read_register(spark, data_dir), read_feed(spark, data_dir)
    ).selectExpr(
        "code",
        "double(is_adblue_available) AS label",
        f"pmod(xxhash64(code), {NUM_FOLDS}) AS fold",
        "tokens",
    )
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    examples = hashing_tf.transform(materialize(stations, "stations"))
    fold_scores = run_concurrently(
        spark,
        *(
            partial(_score_fold, examples, fold_index, folder)
            for fold_index in range(NUM_FOLDS)
        ),
    )
    scores = materialize(union_all(fold_scores), "probabilities")

    labelled = filter_not_null(scores, "label")
    if labelled.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            labelled
        )
        write_parquet(
            spark.range(1).select(F.lit(auc).alias("area_under_roc")),
            f"{folder}/evaluation",
        )
        log.info("Area under the ROC curve: %.3f", auc)
    return scores.selectExpr("code", "label = 1 AS is_adblue_available", "probability")


def _score_fold(examples: DataFrame, number: int, folder: str) -> DataFrame:
    held_out = examples.filter(F.col("fold") == number)
    training = filter_not_null(examples, "label").filter(F.col("fold") != number)
    num_labelled, num_positive = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positive in (0, num_labelled):
        # With fewer than two classes, fall back to the Laplace-smoothed positive rate (0.5 if there are no labels).
        return held_out.select(
            "code",
            "label",
            F.lit((num_positive + 1) / (num_labelled + 2)).alias("probability"),
        )
    # Disable standardization so that rare tokens keep small weights.
    estimator = LogisticRegression(
        regParam=REGULARIZATION_STRENGTH / num_labelled,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    model_path = f"{folder}/models/fold_{number}/{estimator.uid}"
    estimator.fit(training).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(held_out)
    return scored.select(
        "code", "label", vector_to_array("probability")[1].alias("probability")
    )
