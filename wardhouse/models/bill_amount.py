"""Predict bill amounts with a linear regression of the log amount on visit features."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log, struct

from wardhouse.feeds import COMPLETED, INPATIENT
from wardhouse.models.features import build_feature_hasher
from wardhouse.operators.joins import lookup_join
from wardhouse.plans.operations import filter_charges, with_specialization
from wardhouse.settings import AnomalyLimits
from wardhouse.sources.scratch import materialize

_FEATURES = ("status", "visit_type", "specialization", "several_visits")
_L2_REG_PARAM = 0.001


def build_charge_features(
    billing: DataFrame, appointments: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Join each charge to the features of the patient's primary appointment that day, if any.

    The primary appointment is chosen by preferring completed appointments, then inpatient ones.
    """
    ranking_struct = struct(
        (col("status") == COMPLETED).alias("completed"),
        (col("visit_type") == INPATIENT).alias("inpatient"),
        "status",
        "visit_type",
        "specialization",
    )
    visit_features = (
        with_specialization(appointments, doctors, "left")
        .groupBy("patient_id", col("appointment_date").alias("billing_date"))
        .agg(
            F.max(ranking_struct).alias("main"),
            (count("*") > 1).alias("several_visits"),
        )
        .select("patient_id", "billing_date", "main.*", "several_visits")
    )
    return lookup_join(
        filter_charges(billing), visit_features, ["patient_id", "billing_date"], "left"
    ).select("billing_id", "billing_date", "amount", *_FEATURES)


@dataclass(frozen=True)
class BillAmountModel:
    """A fitted bill amount model. `regression` is None if the training set was empty."""

    regression: PipelineModel | None

    @classmethod
    def fit(cls, training_data: DataFrame) -> "BillAmountModel":
        weighted_groups = training_data.groupBy(*_FEATURES).agg(
            avg(log("amount")).alias("label"), count("*").alias("bills")
        )
        weighted_groups = materialize(weighted_groups, "bill-cells")
        if weighted_groups.isEmpty():
            return cls(None)
        estimator = LinearRegression(
            weightCol="bills", regParam=_L2_REG_PARAM, maxIter=30, tol=1e-4
        )
        return cls(
            Pipeline(stages=[build_feature_hasher(_FEATURES), estimator]).fit(
                weighted_groups
            )
        )

    def score(self, bills: DataFrame, anomaly_ratio: float = 5.0) -> DataFrame:
        """Add `expected_amount`, and flag bills over `anomaly_ratio` times that as `unusual`.

        An untrained model falls back to the fixed high-billing limit.
        """
        if self.regression is None:
            predictions = bills
            expected_amount = lit(AnomalyLimits().bill_amount / anomaly_ratio)
        else:
            predictions = self.regression.transform(bills)
            expected_amount = exp("prediction")
        return predictions.select(
            *bills.columns, expected_amount.alias("expected_amount")
        ).withColumn("unusual", col("amount") > anomaly_ratio * col("expected_amount"))
