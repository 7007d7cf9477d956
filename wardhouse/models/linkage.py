"""Record linkage: suggest a patient for rows that were delivered without an id.

Match rules are applied from strictest to loosest, from all attributes down to the name alone, and
the first rule with any candidate is used. A misspelt or changed name usually keeps its first or
last word, so the final rules match on one of those plus all other attributes. Known patients are
pre-aggregated to one best candidate per match key, so rows are never joined to every patient with
the same name.

Confidence is estimated by leave-one-out validation: each known delivery is treated as if its id
were missing, to measure how often each rule recovers the correct patient.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    left,
    lit,
    struct,
    when,
    year,
    zeroifnull,
)

from wardhouse.feeds import PATIENTS
from wardhouse.functions.clock import to_utc_date
from wardhouse.operators.joins import lookup_join
from wardhouse.plans.networks import comparable
from wardhouse.sources.scratch import materialize

# The fields that must match, from strictest rule to loosest: a name field, then other attributes.
_MATCH_RULES = (
    ("name", "gender", "city", "birth_year"),
    ("name", "birth_year"),
    ("name", "city"),
    ("name",),
    ("first_name", "gender", "city", "birth_year"),
    ("last_name", "gender", "city", "birth_year"),
)
# First and last names are derived on demand to keep the profile struct small.
_NAME_PART_EXPRS = {
    "first_name": "substring_index(profile.name, ' ', 1)",
    "last_name": "substring_index(profile.name, ' ', -1)",
}
_MATCH_KEY_COLUMNS = ("clue_name", "clue_rank", "clue_details")
_MAX_AGE = 120


def suggest_patients(raw_patients: DataFrame) -> DataFrame:
    """Return raw rows with a null id, adding `suggested_patient_id` and a `confidence` in [0, 1].

    `matched_on` lists the matching attributes and `candidates` counts the patients that share
    them. Unmatched rows get a null suggestion and confidence 0.
    """
    records = _with_profile(raw_patients)
    records_without_id = records.filter("patient_id IS NULL")
    records_with_id = records.filter("patient_id IS NOT NULL").select(
        "patient_id", "load_ts", "profile"
    )
    known_profiles = (
        records_with_id.distinct()
        .groupBy("patient_id", "profile")
        .agg(count("*").alias("deliveries"))
    )
    known_profiles = materialize(known_profiles, "deliveries")

    matches = _find_best_matches(
        records_without_id.select("profile").distinct(), known_profiles
    )
    matches = matches.join(
        broadcast(_evaluate_match_rules(known_profiles)), "clue_rank", "left"
    )

    smoothed_hit_rate = (zeroifnull("hits") + 1) / (zeroifnull("trials") + 2)
    rule_descriptions = lit([", ".join(rule) for rule in _MATCH_RULES])
    return lookup_join(records_without_id, matches, ["profile"], "left").select(
        *PATIENTS.attributes,
        "load_ts",
        "source_file",
        col("best").alias("suggested_patient_id"),
        zeroifnull(smoothed_hit_rate * col("lead")).alias("confidence"),
        get(rule_descriptions, "clue_rank").alias("matched_on"),
        zeroifnull("candidates").alias("candidates"),
    )


def _with_profile(raw_patients: DataFrame) -> DataFrame:
    age = PATIENTS.field("age").parsed().try_cast("int")
    birth_year = when(age.between(0, _MAX_AGE), year(to_utc_date("load_ts")) - age)
    profile = struct(
        comparable("name"),
        left(comparable("gender"), lit(1)).alias("gender"),
        comparable("city"),
        birth_year.alias("birth_year"),
    )
    return raw_patients.withColumn("profile", profile)


def _attribute_expr(name: str) -> str:
    return _NAME_PART_EXPRS.get(name, f"profile.{name}")


def _is_complete_expr(attributes: Sequence[str]) -> str:
    return " AND ".join(f"profile.{name} IS NOT NULL" for name in ("name", *attributes))


def _explode_match_keys(
    profiles: DataFrame, year_offsets: Sequence[int] = (0,)
) -> DataFrame:
    """Explode each profile into one row per match rule whose attributes are all non-null.

    A rule that uses the birth year produces one row per offset in `year_offsets`, with
    `near_details` hashed from the shifted year.
    """

    def build_hash_expr(rank: int, attributes: Sequence[str], year_offset: int) -> str:
        overrides = {"birth_year": f"birth_year + {year_offset}"}
        hash_args = "".join(
            f", profile.{overrides.get(name, name)}" for name in attributes
        )
        return f"xxhash64({rank}{hash_args})"

    key_structs = [
        f"struct({rank} AS clue_rank, {_attribute_expr(name_part)} AS clue_name,"
        f" {build_hash_expr(rank, attributes, 0)} AS clue_details,"
        f" {build_hash_expr(rank, attributes, year_offset)} AS near_details, {_is_complete_expr(attributes)} AS complete)"
        for rank, (name_part, *attributes) in enumerate(_MATCH_RULES)
        for year_offset in (year_offsets if "birth_year" in attributes else (0,))
    ]
    return profiles.selectExpr("*", f"inline(array({', '.join(key_structs)}))").filter(
        "complete"
    )


def _find_best_matches(
    query_profiles: DataFrame, known_profiles: DataFrame
) -> DataFrame:
    """For each profile, find the patient with most deliveries under its strictest matching rule.

    A birth year derived from an age is only accurate to within one year, so `query_profiles`, the
    smaller side of the join, is expanded to the two adjacent years.
    """
    join_keys = ("clue_name", "clue_rank", "near_details")
    query_keys = (
        _explode_match_keys(query_profiles, (-1, 0, 1))
        .select(*join_keys, "clue_details")
        .distinct()
    )
    best_per_key = (
        lookup_join(
            _explode_match_keys(known_profiles).drop("clue_details"),
            query_keys,
            join_keys,
        )
        .groupBy(*_MATCH_KEY_COLUMNS, "patient_id")
        .agg(F.sum("deliveries").alias("deliveries"))
        .groupBy(*_MATCH_KEY_COLUMNS)
        .agg(
            count("*").alias("candidates"),
            (F.max("deliveries") / F.sum("deliveries")).alias("lead"),
            F.max(struct("deliveries", "patient_id"))["patient_id"].alias("best"),
        )
    )
    return (
        lookup_join(
            _explode_match_keys(query_profiles), best_per_key, _MATCH_KEY_COLUMNS
        )
        .groupBy("profile")
        .agg(F.min(struct("clue_rank", "candidates", "lead", "best")).alias("match"))
        .select("profile", "match.*")
    )


def _evaluate_match_rules(known_profiles: DataFrame) -> DataFrame:
    """Count the held-out deliveries each rule is chosen for (`trials`) and gets right (`hits`)."""
    profile_counts = known_profiles.groupBy("profile").agg(
        F.sum("deliveries").alias("deliveries")
    )
    selected_rules = (
        _with_best_shared_rule_rank(profile_counts, "clue_rank")
        .drop("deliveries")
        .dropna(subset="clue_rank")
    )
    return (
        lookup_join(
            _with_best_shared_rule_rank(known_profiles, "own_rank", "patient_id"),
            selected_rules,
            ["profile"],
        )
        .groupBy("clue_rank")
        .agg(
            F.sum("deliveries").alias("trials"),
            expr("sum(if(own_rank = clue_rank, deliveries, 0)) AS hits"),
        )
    )


def _with_best_shared_rule_rank(
    delivery_counts: DataFrame, rank_column: str, *group_columns: str
) -> DataFrame:
    """Add the rank of the strictest rule that matches another delivery in the same group, if any.

    `delivery_counts` has one row per `group_columns` value and profile, so window size depends on
    the distinct profiles under a match key, not on the number of patients or deliveries.
    """

    def has_other_match(attributes: Sequence[str]) -> Column:
        exact_match_columns = [
            _attribute_expr(name) for name in attributes if name != "birth_year"
        ]
        window = Window.partitionBy(*group_columns, "clue_name", *exact_match_columns)
        if "birth_year" in attributes:
            window = window.orderBy("profile.birth_year").rangeBetween(-1, 1)
        return expr(_is_complete_expr(attributes)) & (
            F.sum("deliveries").over(window) > 1
        )

    # Apply the loosest rules first, so the three stricter rules reuse the shuffle by name.
    ranked = delivery_counts.withColumn(rank_column, lit(None).cast("int"))
    current_name_part = None
    for rank, (name_part, *attributes) in reversed(list(enumerate(_MATCH_RULES))):
        if name_part != current_name_part:
            ranked = ranked.withColumn("clue_name", expr(_attribute_expr(name_part)))
            current_name_part = name_part
        ranked = ranked.withColumn(
            rank_column,
            when(has_other_match(attributes), rank).otherwise(col(rank_column)),
        )
    return ranked.drop("clue_name")
