"""Forecast daily appointments per specialization as a smoothed level times weekday seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    dayofweek,
    explode,
    floor,
    lit,
    sequence,
    zeroifnull,
)

from wardhouse.plans.operations import with_specialization
from wardhouse.settings import Calendar
from wardhouse.sources.scratch import materialize

# Exponential decay factor: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.85
# Pseudo-count of appointments that shrinks a specialization's seasonality towards the hospital's.
_SEASONALITY_PRIOR = 500


def aggregate_daily_demand(appointments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Count `appointments` per `specialization` and `day`, omitting days with none."""
    return (
        with_specialization(appointments, doctors)
        .groupBy("specialization", col("appointment_date").alias("day"))
        .agg(count("*").alias("appointments"))
    )


def forecast(
    demand: DataFrame, training_period: Calendar, days_ahead: int = 28
) -> DataFrame:
    """Return daily `forecast` and `actual` counts for `days_ahead` days after `training_period`."""
    demand = materialize(demand, "demand")
    history = demand.filter(training_period.covers("day")).withColumn(
        "weekday", dayofweek("day")
    )
    total_appointments = F.sum("appointments")

    # Days without appointments have no row but still count towards the denominator.
    recency_weight = F.pow(
        _WEEKLY_DECAY, floor(datediff(lit(training_period.end), "day") / 7)
    )
    total_weight = sum(
        _WEEKLY_DECAY ** (days_ago // 7) for days_ago in range(training_period.days)
    )
    levels = history.groupBy("specialization").agg(
        (F.sum(col("appointments") * recency_weight) / total_weight).alias("level"),
        total_appointments.alias("total"),
    )
    specialization_seasonality = history.groupBy("specialization", "weekday").agg(
        total_appointments.alias("on_weekday")
    )
    hospital_seasonality = history.groupBy("weekday").agg(
        total_appointments.alias("hospital_on_weekday")
    )

    prior = (
        _SEASONALITY_PRIOR
        * zeroifnull("hospital_on_weekday")
        / history.select(total_appointments).scalar()
    )
    weekday_share = (zeroifnull("on_weekday") + prior) / (
        col("total") + _SEASONALITY_PRIOR
    )
    training_end = lit(training_period.end)
    return (
        levels.withColumn(
            "day", explode(sequence(training_end + 1, training_end + days_ahead))
        )
        .withColumn("weekday", dayofweek("day"))
        .join(broadcast(hospital_seasonality), "weekday", "left")
        .join(specialization_seasonality, ["specialization", "weekday"], "left")
        .join(demand, ["specialization", "day"], "left")
        .select(
            "specialization",
            col("day").alias("forecast_date"),
            zeroifnull("appointments").alias("actual"),
            (col("level") * 7 * weekday_share).alias("forecast"),
        )
    )
