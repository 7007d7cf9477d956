"""Appointment no-show probability model.

A logistic regression on appointment features gives the baseline log-odds. A per-patient offset
then adjusts them, and is shrunk toward zero for patients with little history.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, exp, floor, when, zeroifnull

from wardhouse.feeds import COMPLETED, NO_SHOW
from wardhouse.models.features import build_feature_hasher
from wardhouse.operators.joins import lookup_join, union_all
from wardhouse.plans.operations import with_specialization

_FEATURES = ("visit_type", "weekday", "specialization", "age_decade")
_VALID_AGE_RANGE = (1, 120)
_L2_REG_PARAM = 0.01
# Prior variance of the per-patient log-odds offset.
_PATIENT_VARIANCE = 0.5


def get_labelled_appointments(
    appointments: DataFrame, patients: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Return completed and missed appointments with their features and the `no_show` label."""
    resolved = appointments.filter(col("status").isin(COMPLETED, NO_SHOW))
    return with_features(resolved, patients, doctors).select(
        "appointment_id",
        "patient_id",
        "appointment_date",
        *_FEATURES,
        (col("status") == NO_SHOW).alias("no_show"),
    )


def with_features(
    appointments: DataFrame, patients: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Add the model's feature columns. Features of unknown patients and doctors are null."""
    age = when(col("age").between(*_VALID_AGE_RANGE), col("age")).cast("int")
    ages = patients.select("patient_id", floor(age / 10).alias("age_decade"))
    df = lookup_join(
        with_specialization(appointments, doctors, "left"), ages, ["patient_id"], "left"
    )
    return df.withColumn("weekday", dayofweek("appointment_date"))


@dataclass(frozen=True)
class NoShowModel:
    """A fitted regression and a log-odds offset (`shift`) per `patient_id` seen in training."""

    regression: PipelineModel
    patient_shifts: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> "NoShowModel":
        counts = training_df.groupBy(
            *_FEATURES, col("no_show").cast("double").alias("label")
        ).count()
        # One pseudo-observation per class keeps the odds finite, even with an empty training set.
        prior = training_df.sparkSession.range(2, numPartitions=1).selectExpr(
            "id AS label", "1 AS count"
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=_L2_REG_PARAM, maxIter=30, tol=1e-4
        )
        regression = Pipeline(stages=[build_feature_hasher(_FEATURES), estimator]).fit(
            union_all([counts, prior])
        )

        predicted = _logistic(col("log_odds"))
        residual_sum = F.sum(col("no_show").cast("int") - predicted)
        posterior_precision = F.sum(predicted * (1 - predicted)) + 1 / _PATIENT_VARIANCE
        by_patient = _with_log_odds(regression, training_df).groupBy("patient_id")
        return cls(
            regression,
            by_patient.agg((residual_sum / posterior_precision).alias("shift")),
        )

    def score(self, appointments: DataFrame) -> DataFrame:
        """Add the no-show `probability`. `appointments` must already have the feature columns."""
        df = _with_log_odds(self.regression, appointments)
        df = lookup_join(df, self.patient_shifts, ["patient_id"], "left")
        probability = _logistic(col("log_odds") + zeroifnull("shift"))
        return df.select(*appointments.columns, probability.alias("probability"))


def _with_log_odds(regression: PipelineModel, df: DataFrame) -> DataFrame:
    log_odds = vector_to_array("rawPrediction")[1]
    return regression.transform(df).select(*df.columns, log_odds.alias("log_odds"))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
