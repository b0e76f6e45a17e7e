"""Decompose model scores into per-feature contributions using Shapley values."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txforge.models.classifiers import (
    Features,
    bin_columns,
    build_binning_stage,
    aggregate_patterns,
    with_predictions,
)
from txforge.operators.joins import lookup
from txforge.operators.rows import repartition_by_hash
from txforge.sources.workspace import materialize


def with_contributions(
    df: DataFrame,
    model: PipelineModel,
    features: Features,
    baseline: Mapping[str, float | None],
) -> DataFrame:
    """Add `<feature>_contribution`: the exact Shapley value of each feature for the row's score.

    A row's contributions sum to its score minus the score of `baseline`. Computing them requires
    scoring every feature subset, with the excluded features set to their baseline values. The
    model only uses bin indices, so this runs once per pattern rather than once per row.
    """
    n_features = len(features)
    bin_cols = bin_columns(features)
    patterns = build_binning_stage(features).transform(
        aggregate_patterns(df, features, [])
    )
    patterns = repartition_by_hash(
        patterns.select(F.struct(*bin_cols).alias("pattern"), *features), "pattern"
    )

    def is_in_subset(index: int) -> Column:
        return F.bit_get("subset", F.lit(index)) == 1

    subsets = F.explode(F.sequence(F.lit(0), F.lit(2**n_features - 1)))
    masked_features = {
        name: F.when(is_in_subset(index), F.col(name)).otherwise(baseline[name])
        for index, name in enumerate(features)
    }
    scored_df = with_predictions(
        patterns.withColumn("subset", subsets).withColumns(masked_features), model
    )

    # weights[k] is the Shapley weight of a feature's marginal contribution to a subset of k others.
    weights = F.lit(
        [1 / (n_features * math.comb(n_features - 1, k)) for k in range(n_features)]
    )
    subset_size = F.bit_count("subset")
    included_term = F.get(weights, subset_size - 1) * F.col("score")
    excluded_term = F.get(weights, subset_size) * F.col("score")
    contributions = scored_df.groupBy(
        *(F.col("pattern")[name].alias(name) for name in bin_cols)
    ).agg(
        *(
            F.sum(
                F.when(is_in_subset(index), included_term).otherwise(-excluded_term)
            ).alias(f"{name}_contribution")
            for index, name in enumerate(features)
        )
    )
    return lookup(
        build_binning_stage(features).transform(df),
        materialize(contributions),
        bin_cols,
    ).drop(*bin_cols)
