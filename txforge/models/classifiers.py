"""Fit MLlib classifiers on datasets of any size without sampling.

Each feature is discretised into a few bins, and rows with the same bins and label are aggregated
into one weighted row, called a pattern. Every row contributes, but training iterates over a table
bounded by the number of bin combinations. Binning is the first pipeline stage and is saved with
the model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txforge.domain import DEFAULT_SEED
from txforge.sources.workspace import materialize

# Maps each feature to its ascending bin edges. A value's bin index is the number of edges it
# exceeds, or 0 if it is null.
Features = Mapping[str, Sequence[float]]

# Fixed partitioning of the patterns makes training reproducible on any cluster.
_PATTERN_PARTITIONS = 4


def forest(seed: int = DEFAULT_SEED) -> Estimator:
    """Build a random forest that uses feature subsampling without bootstrapping.

    A pattern can carry too much weight to be left out of a bootstrap sample.
    """
    return RandomForestClassifier(
        numTrees=20,
        maxDepth=8,
        featureSubsetStrategy="0.5",
        bootstrap=False,
        minInstancesPerNode=2,
        weightCol="weight",
        seed=seed,
    )


def scorecard() -> Estimator:
    """Build a logistic regression whose log-odds are linear in each feature's bin index."""
    return LogisticRegression(maxIter=20, regParam=1e-4, weightCol="weight")


def bin_columns(features: Features) -> list[str]:
    """Return the names of the columns added by the `build_binning_stage` transformer."""
    return [f"{name}_bin" for name in features]


def build_binning_stage(features: Features) -> SQLTransformer:
    """Build the pipeline stage that adds a bin index column for each feature."""
    case_exprs = []
    for (name, edges), bin_col in zip(features.items(), bin_columns(features)):
        when_clauses = " ".join(
            f"WHEN {name} <= {edge}D THEN {n}" for n, edge in enumerate(edges)
        )
        case_exprs.append(
            f"CASE WHEN {name} IS NULL THEN 0 {when_clauses} ELSE {len(edges)} END AS {bin_col}"
        )
    return SQLTransformer(statement=f"SELECT *, {', '.join(case_exprs)} FROM __THIS__")


def aggregate_patterns(
    df: DataFrame, features: Features, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Group by `keys` and feature bins, computing `agg_exprs` and a representative value per bin."""
    group_cols = [*keys, *bin_columns(features)]
    min_values = (F.min(name).alias(name) for name in features)
    return materialize(
        build_binning_stage(features)
        .transform(df)
        .groupBy(*group_cols)
        .agg(*min_values, *agg_exprs)
        .repartition(_PATTERN_PARTITIONS, *group_cols)
        .sortWithinPartitions(*group_cols)
        .drop(*bin_columns(features))
    )


def fit_patterns(
    patterns: DataFrame,
    features: Features,
    label_col: str,
    estimator: Estimator,
    balance: float = 0.0,
) -> PipelineModel:
    """Fit `estimator` to patterns with `weight` and `label_col`, where 0 is the negative class.

    Args:
        balance: How strongly to upweight rare classes: 0 leaves weights unchanged, and 1 gives
            all classes the same total weight.
    """
    train_df = patterns.select(
        *features, F.col(label_col).cast("int").alias("label"), "weight"
    )
    class_totals = dict(train_df.groupBy("label").sum("weight").collect())
    if not class_totals:
        # With no training data, fit on one placeholder row so the model always predicts 0.
        placeholder = {
            **dict.fromkeys([*features, "label"], F.lit(0)),
            "weight": F.lit(1),
        }
        train_df, class_totals = patterns.sparkSession.range(1).withColumns(
            placeholder
        ), {0: 1}
    class_weights = [
        (max(class_totals.values()) / class_totals.get(n, 1)) ** balance
        for n in range(max(class_totals) + 1)
    ]
    weighted_df = train_df.withColumn(
        "weight", F.col("weight") * F.get(F.lit(class_weights), "label")
    )
    assembler = VectorAssembler(inputCols=bin_columns(features), outputCol="features")
    return Pipeline(stages=[build_binning_stage(features), assembler, estimator]).fit(
        weighted_df
    )


def fit_forest(
    df: DataFrame,
    features: Features,
    label_col: str,
    *,
    evidence: Column | None = None,
    balance: float = 0.0,
    seed: int = DEFAULT_SEED,
) -> PipelineModel:
    """Aggregate `df` into weighted patterns and fit a random forest to them.

    Args:
        evidence: Aggregate expression for each pattern's weight. Defaults to its row count.
    """
    weight = F.count("*") if evidence is None else evidence
    patterns = aggregate_patterns(df, features, [label_col], weight.alias("weight"))
    return fit_patterns(patterns, features, label_col, forest(seed), balance)


def with_predictions(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted` (the most likely class) and `score` (the probability of a non-zero class)."""
    score = 1 - vector_to_array(F.col("probability"))[0]
    predicted = F.col("prediction").cast("int").alias("predicted")
    return model.transform(df).select(*df.columns, predicted, score.alias("score"))
