"""Sample a corpus to target weights using iterative proportional fitting (raking).

Targets for source, language and topic are interdependent, since each source has its own mix of the
other two. Raking assigns a factor to every value and updates the factors one dimension at a time
until all marginals match their targets (Deming and Stephan, 1940). Each document is then sampled
with probability equal to the product of its factors. Factors are stored in log space because
conflicting targets make them diverge.

Only built-in expressions are used. The corpus is read once to count tokens per cell and once to
sample. Fitting aggregates the cell table. Dimensions may have any cardinality: their factors are
materialized as a table and joined to the cells and the corpus, which is shuffled only if that table
is too large to broadcast. Factors for low-cardinality dimensions are inlined in the query plan.
"""

import json
import math
import warnings
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import count, islice
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    exp,
    expr,
    from_json,
    greatest,
    least,
    lit,
    log1p,
    octet_length,
    pmod,
    shiftrightunsigned,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from wardhouse.sources.scratch import Scratch, materialize

# Fallback key for null and for any value without an explicit weight.
OTHER = None

# Per-value weights, as a mapping or a DataFrame of distinct `value`s and their `weight`.
Weights = Mapping[str | None, float] | DataFrame

_CELLS_PER_TASK = 1_000_000
# Lookups in an inlined map are linear scans, so a join is used above this many values.
_MAX_INLINE_VALUES = 1_000
_LOG_OF_ZERO = -math.inf
# Stop early once this many sweeps together reduce the error by less than this fraction.
_MAX_STALLED_SWEEPS = 10
_MIN_IMPROVEMENT = 0.001
_CONTENT_WORD_BYTES = 6


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words as a proxy for tokens. Null text counts as 0."""
    return coalesce(array_size(array_remove(_split_words(text_col), "")), lit(0)).cast(
        "bigint"
    )


def vocabulary_topic(text_col: str = "text", num_topics: int = 8) -> Column:
    """Assign a coarse topic from a min-hash of the long words, for corpora without topic labels.

    The more vocabulary two texts share, the more likely they are to get the same topic. The result
    is null for texts with no long words.
    """
    content_words = F.filter(
        _split_words(text_col), lambda word: octet_length(word) >= _CONTENT_WORD_BYTES
    )
    min_hash = array_min(transform(content_words, lambda word: xxhash64(word)))
    return concat(lit("topic"), pmod(min_hash, lit(num_topics)).cast("string"))


def count_tokens_per_cell(
    docs: DataFrame, dimensions: Mapping[str, Column], token_count: Column
) -> DataFrame:
    """Return a materialized table of total `tokens` for each combination of dimension values.

    Null and negative token counts are treated as 0.
    """
    dimension_cols = [
        column.cast("string").alias(dim) for dim, column in dimensions.items()
    ]
    doc_tokens = docs.select(
        *dimension_cols, greatest(token_count, lit(0)).alias("tokens")
    )
    cells = (
        doc_tokens.groupBy(*dimensions)
        .agg(F.sum("tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    return _coalesce_cells(materialize(cells, "cells"))


def compute_temperature_weights(
    cells: DataFrame, exponent: float = 0.5
) -> dict[str, DataFrame]:
    """Weight each value by its token count raised to `exponent`: 1 is proportional, 0 is uniform.

    Every value of a dimension gets an explicit weight. The weight for null is keyed by `OTHER`.
    """
    weight = F.pow(F.sum("tokens"), exponent).alias("weight")
    return {
        dim: cells.groupBy(col(dim).alias("value")).agg(weight)
        for dim in cells.drop("tokens").columns
    }


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling factors for each dimension's values, in log space.

    `gap` is the maximum relative error of any marginal under these factors. It stays above the
    tolerance if the targets conflict on this corpus.
    """

    log_factors: Mapping[str, Weights]
    gap: float = math.inf

    def with_probability(
        self,
        docs: DataFrame,
        dimensions: Mapping[str, Column],
        output_col: str = "probability",
    ) -> DataFrame:
        """Add a column with each document's sampling probability."""
        factor_cols = {dim: _generate_unique_name() for dim in self.log_factors}
        for dim, factors in self.log_factors.items():
            docs = _lookup_weights(
                docs, factors, dimensions[dim], factor_cols[dim], _LOG_OF_ZERO
            )
        return docs.withColumn(
            output_col, _sampling_probability(factor_cols.values())
        ).drop(*factor_cols.values())


def is_sampled(probability: Column, seed: int = 0) -> Column:
    """Return whether a document is sampled, based only on its `doc_id`, `probability` and `seed`.

    This is deterministic across task retries. Rows with a duplicate or null id share a random value.
    """
    random_value = (
        shiftrightunsigned(xxhash64(lit(f"mixture {seed}"), "doc_id"), 11) / 2.0**53
    )
    return random_value < probability


def rake(
    cells: DataFrame,
    targets: Mapping[str, Weights],
    token_share: float = 0.5,
    tolerance: float = 0.005,
    max_sweeps: int | None = None,
) -> Mixture:
    """Fit factors that sample `token_share` of the tokens and match each dimension's target weights.

    Documents are never upsampled: a value with fewer tokens than its target is kept in full, and
    the dimension's other values cover the shortfall. Values with no weight, explicit or via `OTHER`,
    are excluded from both the sample and the token total. Weights for absent values are ignored.

    Sweeps run until every marginal is within `tolerance`, the error stops improving, or the
    optional `max_sweeps` is reached. An error above `tolerance` is reported in a `RuntimeWarning`.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError("raking needs targets, and a token share above 0 and up to 1")
    with Scratch(cells.sparkSession, "raking") as scratch:
        factors, max_error = _RakingProblem(scratch, cells, targets, token_share).swept(
            tolerance, max_sweeps
        )
        mixture = Mixture(
            {
                dim: _materialize_factors(dim_factors)
                for dim, dim_factors in factors.items()
            },
            max_error,
        )
    if max_error > tolerance:
        warnings.warn(
            f"the sample misses a target weight by {max_error:.2%}, where {tolerance:.2%} is tolerated; "
            "the targets may contradict each other on this corpus",
            RuntimeWarning,
            stacklevel=2,
        )
    return mixture


def mix_to_targets(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    token_count: Column,
    targets: Mapping[str, Weights] | None = None,
    token_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample `docs` so the expected token distribution matches `targets`, preserving all columns.

    `targets` maps dimension names to the weights of their values, and defaults to
    `compute_temperature_weights`. Null values are treated as `OTHER`. Documents with no tokens are
    sampled at the same rate as the rest of their cell, and an empty input produces an empty sample.
    If the targets cannot all be met, a `RuntimeWarning` reports the remaining error.
    """
    cells = count_tokens_per_cell(docs, dimensions, token_count)
    mixture = rake(cells, targets or compute_temperature_weights(cells), token_share)
    probability_col = _generate_unique_name()
    weighted_docs = mixture.with_probability(docs, dimensions, probability_col)
    return weighted_docs.filter(is_sampled(col(probability_col), seed)).drop(
        probability_col
    )


class _RakingProblem:
    """Fits factors to per-value token targets over cells with positive weight in every dimension."""

    def __init__(
        self,
        scratch: Scratch,
        cells: DataFrame,
        targets: Mapping[str, Weights],
        token_share: float,
    ):
        self._scratch = scratch
        self._first_factors: dict[str, Weights] = {}
        for dim, target_weights in targets.items():
            weights = self._held(target_weights, cells.sparkSession)
            self._first_factors[dim] = _build_keep_all_factors(weights)
            cells = _lookup_weights(cells, weights, col(dim), dim).filter(
                col(dim)["weight"] > 0
            )
        self._cells = _coalesce_cells(scratch.materialize(cells))
        self._levels = {dim: self._level(dim, token_share) for dim in targets}

    def swept(
        self, tolerance: float, max_sweeps: int | None
    ) -> tuple[dict[str, Weights], float]:
        """Run raking sweeps and return the fitted factors with their maximum relative error.

        If `tolerance` is not reached, the factors come from the last sweep that improved. A lower
        total error also counts as an improvement, so one infeasible target does not stop the
        others from being fitted.
        """
        factors = dict(self._first_factors)
        best_factors = self._first_factors
        max_errors = dict.fromkeys(factors, math.inf)
        total_errors = {}
        best_errors, stalled_sweeps = [math.inf, math.inf], 0
        for _ in islice(count(), max_sweeps):
            for dim in factors:
                factors[dim], max_errors[dim], total_errors[dim] = self._corrected(
                    factors, dim
                )
                if (
                    max(max_errors.values()) <= tolerance
                    and (max_error := self._gap(factors)) <= tolerance
                ):
                    return factors, max_error
            errors = [max(max_errors.values()), sum(total_errors.values())]
            if any(
                error < best_error * (1 - _MIN_IMPROVEMENT)
                for error, best_error in zip(errors, best_errors)
            ):
                best_factors, best_errors, stalled_sweeps = (
                    dict(factors),
                    list(map(min, errors, best_errors)),
                    0,
                )
            elif (stalled_sweeps := stalled_sweeps + 1) == _MAX_STALLED_SWEEPS:
                break
        return best_factors, self._gap(best_factors)

    def _gap(self, factors: Mapping[str, Weights]) -> float:
        return max(self._corrected(factors, dim)[1] for dim in factors)

    def _corrected(
        self, factors: Mapping[str, Weights], dim: str
    ) -> tuple[Weights, float, float]:
        """Return a dimension's updated factors, and its maximum and total error before the update.

        The total is summed on a log scale so that one large error does not mask the others.
        """
        cells = self._cells
        factor_cols = {name: _generate_unique_name() for name in factors}
        for name, dim_factors in factors.items():
            cells = _lookup_weights(
                cells, dim_factors, col(name)["value"], factor_cols[name], _LOG_OF_ZERO
            )
        cell_probabilities = cells.select(
            col(dim)["value"].alias("value"),
            (col(dim)["weight"] * self._levels[dim]).alias("asked"),
            col(factor_cols[dim])["weight"].alias("factor"),
            _sampling_probability(factor_cols.values()).alias("chance"),
            "tokens",
        )
        marginal = cell_probabilities.groupBy("value").agg(
            expr("max(factor) AS factor"),
            expr("least(max(asked), sum(tokens)) AS goal"),
            expr("sum(if(chance = 1, tokens * chance, 0)) AS certain"),
            expr("sum(if(chance < 1, tokens * chance, 0)) AS sampled"),
        )
        # Cells already sampled with probability 1 cannot contribute more tokens.
        log_ratio = expr(
            "if(goal > certain + sampled AND sampled > 0,"
            " ln(goal - certain) - ln(sampled), ln(goal / (certain + sampled)))"
        )
        updates = marginal.select(
            "value",
            (col("factor") + log_ratio).alias("weight"),
            expr("abs((certain + sampled) / goal - 1) AS miss"),
        )
        if not isinstance(factors[dim], DataFrame):
            rows = updates.collect()
            updated_factors = {
                **factors[dim],
                **{row.value: row.weight for row in rows},
            }
            errors = [row.miss for row in rows]
            return (
                updated_factors,
                max(errors, default=0.0),
                sum(map(math.log1p, errors)),
            )
        # Values with no matching cell keep their current factor.
        merged = (
            factors[dim]
            .alias("old")
            .join(updates.alias("new"), expr("old.value <=> new.value"), "left")
        )
        materialized = self._scratch.materialize(
            merged.selectExpr(
                "old.value", "coalesce(new.weight, old.weight) AS weight", "miss"
            )
        )
        max_error, total_error = materialized.select(
            F.max("miss"), F.sum(log1p("miss"))
        ).first()
        return materialized.drop("miss"), max_error or 0.0, total_error or 0.0

    def _held(self, weights: Weights, spark: SparkSession) -> Weights:
        """Return `weights` as a mapping if small enough to inline, or else a materialized table."""
        if not isinstance(weights, DataFrame):
            if len(weights) <= _MAX_INLINE_VALUES:
                return weights
            pairs = [
                (value if value is OTHER else str(value), float(weight))
                for value, weight in weights.items()
            ]
            weights = spark.createDataFrame(pairs, "value string, weight double")
        materialized = self._scratch.materialize(
            weights.selectExpr("string(value) AS value", "double(weight) AS weight")
        )
        return (
            dict(materialized.collect())
            if materialized.count() <= _MAX_INLINE_VALUES
            else materialized
        )

    def _level(self, dim: str, token_share: float) -> float:
        """Find the tokens per unit weight that fill the budget, capping each value at its total."""
        marginal = self._cells.groupBy(col(dim)["value"].alias("value")).agg(
            F.max(col(dim)["weight"]).alias("weight"), F.sum("tokens").alias("tokens")
        )
        scale, prev_capped_tokens = 0.0, None
        while True:
            is_capped = col("tokens") <= col("weight") * scale
            total_tokens, capped_tokens, remaining_weight = marginal.select(
                F.sum("tokens"),
                F.sum(when(is_capped, col("tokens")).otherwise(0)),
                F.sum(when(~is_capped, col("weight"))),
            ).first()
            if not remaining_weight or capped_tokens == prev_capped_tokens:
                return scale
            scale = max(
                scale, (token_share * total_tokens - capped_tokens) / remaining_weight
            )
            prev_capped_tokens = capped_tokens


def _split_words(text_col: str) -> Column:
    return split(text_col, r"\s+")


def _coalesce_cells(cells: DataFrame) -> DataFrame:
    return cells.coalesce(1 + cells.count() // _CELLS_PER_TASK)


def _generate_unique_name() -> str:
    return f"mixing_{uuid4().hex}"


def _build_keep_all_factors(weights: Weights) -> Weights:
    """Build log factors that keep values with positive weight in full and exclude all others."""
    if isinstance(weights, DataFrame):
        factor = when(col("weight") > 0, 0.0).otherwise(_LOG_OF_ZERO)
        return weights.withColumn("weight", factor)
    return {
        value: 0.0 if weight > 0 else _LOG_OF_ZERO for value, weight in weights.items()
    }


def _materialize_factors(factors: Weights) -> Weights:
    return (
        materialize(factors, "factors") if isinstance(factors, DataFrame) else factors
    )


def _sampling_probability(factor_cols: Iterable[str]) -> Column:
    log_factors = [col(column)["weight"] for column in factor_cols]
    return exp(least(lit(0.0), sum(log_factors, start=lit(0.0))))


def _lookup_weights(
    df: DataFrame,
    weights: Weights,
    value: Column,
    output_col: str,
    default: float = 0.0,
) -> DataFrame:
    """Add a struct of each row's `value` and `weight`, falling back to `OTHER`, then `default`."""
    value = value.cast("string")
    key_col = _generate_unique_name()
    weight_col = _generate_unique_name()
    if isinstance(weights, DataFrame):
        lookup = weights.select(
            col("value").alias(key_col), col("weight").alias(weight_col)
        )
        df = df.join(lookup, value == col(key_col), "left")
        matched_weight = col(weight_col)
        fallback_weight = weights.filter("value IS NULL").select("weight").scalar()
    else:
        lookup = {
            key: float(weight) for key, weight in weights.items() if key is not OTHER
        }
        weight_map = from_json(lit(json.dumps(lookup)), "map<string, double>")
        matched_weight = try_element_at(weight_map, value)
        fallback_weight = lit(float(weights.get(OTHER, default)))
    weight_struct = struct(
        when(matched_weight.isNotNull(), value).alias("value"),
        coalesce(matched_weight, fallback_weight, lit(default)).alias("weight"),
    )
    return df.withColumn(output_col, weight_struct).drop(key_col, weight_col)
