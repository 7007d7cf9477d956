"""Graph analytics on the feeds: patient identity resolution and doctor referral ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    lag,
    lead,
    lower,
    trim,
    when,
)

from wardhouse.feeds import COMPLETED
from wardhouse.operators.components import connected_components
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.pagerank import grouped_pagerank
from wardhouse.sources.scratch import materialize

# Values entered at registration when the patient's name is unavailable.
PLACEHOLDER_NAMES = ("unknown", "not given", "newborn")


def comparable(column: str) -> Column:
    """Trim and lowercase a patient attribute, mapping blanks and placeholder names to null."""
    normalized = lower(trim(column))
    null_values = ("", *PLACEHOLDER_NAMES) if column == "name" else ("",)
    return when(~normalized.isin(*null_values), normalized).alias(column)


def resolve_patient_identities(raw_patients: DataFrame) -> DataFrame:
    """Transitively group patient ids that ever shared the same name, gender and city.

    Each id is linked only to the minimum id with the same match key, so the edge count grows
    linearly rather than quadratically with the number of ids sharing a key.
    """
    match_keys = ["name", "gender", "city"]
    patients = raw_patients.dropna(subset="patient_id")
    normalized = patients.select("patient_id", *map(comparable, match_keys)).dropna()
    normalized = materialize(normalized.distinct(), "signatures")
    anchors = (
        normalized.groupBy(*match_keys)
        .agg(F.min("patient_id").alias("anchor"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = lookup_join(normalized, anchors, match_keys).select("patient_id", "anchor")
    components = materialize(
        connected_components(edges).toDF("patient_id", "component"), "components"
    )
    groups = components.groupBy("component").agg(
        F.min("patient_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        patients.select("patient_id")
        .distinct()
        .join(lookup_join(components, groups, ["component"]), "patient_id", "left")
        .selectExpr(
            "patient_id",
            "coalesce(group_id, patient_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def rank_doctors_by_referrals(
    appointments: DataFrame,
    doctors: DataFrame,
    within_days: int = 30,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Rank doctors by PageRank over the inferred referral graph.

    When a patient's consecutive visit dates are at most `within_days` apart, a referral is
    inferred from each doctor on the earlier date to each other doctor on the later date.
    """
    doctor_ids = doctors.select("doctor_id")
    completed = appointments.filter(col("status") == COMPLETED).dropna(
        subset="patient_id"
    )
    visits = materialize(
        lookup_join(completed, doctor_ids, ["doctor_id"], "left_semi").selectExpr(
            "patient_id", "doctor_id AS node", "appointment_date AS day"
        ),
        "visits",
    )
    ranks = grouped_pagerank(
        doctor_ids.toDF("node"),
        _build_referral_groups(visits, within_days),
        iterations,
        damping,
    )
    return ranks.selectExpr(
        "node AS doctor_id",
        "weight_in AS referrals_in",
        "weight_out AS referrals_out",
        "score",
    )


def _build_referral_groups(visits: DataFrame, within_days: int) -> DataFrame:
    """Build a group per pair of consecutive visit dates, keyed by the earlier date and patient."""
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    visit_date = col("day")
    prev_date = col("previous")
    next_date = col("following")
    referral_dates = array(
        when(datediff(next_date, visit_date) <= within_days, visit_date),
        when(datediff(visit_date, prev_date) <= within_days, prev_date),
    )
    referral_date_lookup = (
        visits.select("patient_id", "day")
        .distinct()
        .withColumns(
            {
                "previous": lag(visit_date).over(patient_window),
                "following": lead(visit_date).over(patient_window),
            }
        )
        .select("patient_id", "day", explode(referral_dates).alias("handover_day"))
        .dropna(subset="handover_day")
    )
    return (
        lookup_join(visits, referral_date_lookup, ["patient_id", "day"])
        .groupBy(concat_ws(" ", "handover_day", "patient_id").alias("group"), "node")
        .agg(
            bool_or(visit_date == col("handover_day")).alias("gives"),
            bool_or(visit_date != col("handover_day")).alias("receives"),
        )
    )
