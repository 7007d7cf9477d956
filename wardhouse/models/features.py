"""Feature encoding shared by the models."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher

_NUM_HASH_FEATURES = 1 << 14


def build_feature_hasher(columns: Sequence[str]) -> FeatureHasher:
    """Build a hashing one-hot encoder. It needs no vocabulary for free text and ignores nulls."""
    return FeatureHasher(
        inputCols=list(columns),
        categoricalCols=list(columns),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
