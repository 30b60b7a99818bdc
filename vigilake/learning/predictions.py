"""Report-level outcome prediction, with a 20% holdout set for evaluation."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.ages import completed_years
from vigilake.functions.text import is_informative
from vigilake.learning.features import age_features, with_features
from vigilake.models.faers import PRIMARY_SUSPECT, with_outcome_flags
from vigilake.models.faers_repairs import clean_demographics
from vigilake.models.vaers import report_symptoms, report_types

HOLDOUT_MODULUS = 5

# A fit converges when 20 consecutive iterations improve by less than _TOLERANCE * initial loss.
_TOLERANCE, _MAX_PASSES = 1e-3, 1000
_SEVERITY_FLAGS = ("died", "l_threat", "x_stay", "disable", "er_visit", "er_ed_visit")


def score_death_risk(
    demographics: DataFrame,
    drugs: DataFrame,
    reactions: DataFrame,
    outcomes: DataFrame,
    l2_penalty: float = 5.0,
) -> DataFrame:
    """Score each drug report's `risk` of death from its demographics, suspect drug and reactions.

    The holdout split is by case, so no version of a held-out case leaks into training.
    """
    reports = with_outcome_flags(clean_demographics(demographics), outcomes).select(
        "primaryid",
        (F.col("caseid") % HOLDOUT_MODULUS == 0).alias("held_out"),
        "died",
        "sex",
        "age_grp",
        completed_years("age", "age_cod").alias("age"),
    )
    numeric_features = {
        **age_features("age"),
        "only_said_elderly": F.expr("age IS NULL AND age_grp = 'E'"),
        "male": F.col("sex") == "M",
        "female": F.col("sex") == "F",
    }
    suspects = drugs.filter(F.col("role_cod") == PRIMARY_SUSPECT)
    terms = {
        "suspects": suspects.selectExpr("primaryid", "prod_ai AS term"),
        "reactions": reactions.selectExpr("primaryid", "pt AS term"),
    }
    examples = with_features(reports, "primaryid", numeric_features, terms)

    training = examples.filter("NOT held_out").withColumn(
        "label", F.col("died").cast("double")
    )
    train_count, death_count = training.agg(F.count("*"), F.count_if("died")).first()
    if 0 < death_count < train_count:
        model = _fit(LogisticRegression(regParam=l2_penalty / train_count), training)
        risk = vector_to_array("probability")[1]
        scored = model.transform(examples).withColumn("risk", risk)
    else:
        scored = examples.withColumn(
            "risk", F.lit((death_count + 1) / (train_count + 2))
        )
    return scored.select("primaryid", "held_out", "died", "risk")


def estimate_hospital_days(
    events: DataFrame, doses: DataFrame, symptoms: DataFrame, l2_penalty: float = 400.0
) -> DataFrame:
    """Predict length of stay for each hospitalised vaccine report, even if `hospdays` is null."""
    split = (
        F.when(F.expr("hospdays IS NULL OR hospdays < 0"), "missing")
        .when(F.col("vaers_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    hospital_stays = events.filter("hospital").select(
        "vaers_id",
        split.alias("data_split"),
        "hospdays",
        "age_yrs",
        "recovd",
        is_informative("cur_ill").alias("ill"),
        *_SEVERITY_FLAGS,
    )
    numeric_features = age_features("age_yrs")
    numeric_features["old_and_ill"] = F.when(F.col("ill"), numeric_features["past_50"])
    numeric_features["not_recovered"] = F.col("recovd") == "N"
    numeric_features.update({flag: F.col(flag) for flag in ("ill", *_SEVERITY_FLAGS)})
    all_terms = {"types": report_types(doses), "symptoms": report_symptoms(symptoms)}
    terms = {
        kind: term_df.toDF("vaers_id", "term").join(
            hospital_stays, "vaers_id", "left_semi"
        )
        for kind, term_df in all_terms.items()
    }
    examples = with_features(hospital_stays, "vaers_id", numeric_features, terms)

    training = examples.filter("data_split = 'train'")
    if train_count := training.count():
        ridge = LinearRegression(
            labelCol="hospdays", regParam=l2_penalty / train_count, solver="l-bfgs"
        )
        predicted_days = F.greatest("prediction", F.lit(0.0))
        scored = (
            _fit(ridge, training)
            .transform(examples)
            .withColumn("predicted_days", predicted_days)
        )
    else:
        scored = examples.withColumn("predicted_days", F.lit(None).cast("double"))
    return scored.select("vaers_id", "data_split", "hospdays", "predicted_days")


def _fit(
    estimator: LogisticRegression | LinearRegression, training: DataFrame
) -> Model:
    """Fit without feature standardization, raising ArithmeticError if the fit does not converge."""
    estimator.setParams(standardization=False, tol=_TOLERANCE, maxIter=_MAX_PASSES)
    model = estimator.fit(training)
    if model.summary.totalIterations >= _MAX_PASSES:
        raise ArithmeticError(f"the fit did not converge in {_MAX_PASSES} passes")
    return model
