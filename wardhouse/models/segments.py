"""Patient segmentation using k-means on visits, no-shows, billing and diseases."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from wardhouse.feeds import NO_SHOW
from wardhouse.plans.cleaning import ValidatedTables
from wardhouse.plans.operations import filter_charges
from wardhouse.session import run_in_parallel
from wardhouse.sources.scratch import materialize

MEASURES = ("visits", "no_shows", "billed", "diseases")

# Patients are binned into grid cells of this width, in standard deviations, before clustering.
_CELL_WIDTH = 0.05


def patient_measures(validated: ValidatedTables) -> DataFrame:
    """Return the four `MEASURES` for every patient, defaulting to 0 where there is no data."""
    visits = validated.appointments.groupBy("patient_id").agg(
        count("*").alias("visits"), count_if(col("status") == NO_SHOW).alias("no_shows")
    )
    billed = (
        filter_charges(validated.billing)
        .groupBy("patient_id")
        .agg(F.sum("amount").alias("billed"))
    )
    diseases = validated.medical.groupBy("patient_id").agg(
        count_distinct("disease").alias("diseases")
    )
    patients = validated.patients.select("patient_id")
    for measure_df in (visits, billed, diseases):
        patients = patients.join(measure_df, "patient_id", "left")
    return patients.fillna(0)


def with_segments(
    measures: DataFrame, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Add each patient's `segment`.

    Features are the standardized log1p of each measure. The lowest-cost model of `num_runs` is
    used, since a single run can allocate a whole cluster to one shared desk id.
    """
    measures = materialize(measures, "patient-measures")
    features = _standardize_measures(measures)
    if not features:
        return measures.withColumn("segment", lit(0))

    cells = measures.groupBy(
        *[floor(feature / _CELL_WIDTH) for feature in features]
    ).agg(
        array_to_vector(array(*map(avg, features))).alias("features"),
        count("*").alias("patients"),
    )
    cells = materialize(cells.select("features", "patients"), "patient-cells")
    estimators = [
        KMeans(k=num_segments, weightCol="patients", predictionCol="segment", seed=seed)
        for seed in range(num_runs)
    ]
    models = run_in_parallel(
        cells.sparkSession, [partial(estimator.fit, cells) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    features_df = measures.withColumn("features", array_to_vector(array(*features)))
    return best_model.transform(features_df).drop("features")


def _standardize_measures(measures: DataFrame) -> list[Column]:
    """Return the z-score of each log1p-transformed measure, skipping those with zero variance."""
    log_measures = [log1p(name) for name in MEASURES]
    stat_exprs = [struct(avg(column), stddev_pop(column)) for column in log_measures]
    stats = measures.agg(*stat_exprs).first()
    return [
        (column - mean) / stddev
        for column, (mean, stddev) in zip(log_measures, stats)
        if stddev
    ]
