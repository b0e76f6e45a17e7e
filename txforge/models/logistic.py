"""A small, interpretable logistic regression model for fraud."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import DEFAULT_RULES, FraudRules
from txforge.functions.common import clamp
from txforge.plans.detection.baselines import load_payments_with_ratio
from txforge.sources.tables import TableReader
from txforge.sources.workspace import materialize

_MAX_RATIO = 10.0


def weighted_logistic_model(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = 0.005,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit a logistic regression with equal total weight for fraudulent and genuine payments.

    Minimises the weighted mean log loss plus `penalty` times the sum of squared coefficients,
    excluding the intercept. Returns (term, coefficient) rows, or no rows if a class is missing.
    """
    amount = F.col("tx_amount")
    terms = {
        "log_amount": F.log1p(F.greatest(amount, F.lit(0.0))),
        f"over_{rules.threshold:g}": (amount > rules.threshold).cast("double"),
        "ratio": clamp(F.col("ratio"), 0.0, _MAX_RATIO),
    }
    payments = load_payments_with_ratio(TableReader(spark, data_dir), rules)
    payments = materialize(payments.select("tx_fraud", "tx_amount", "ratio"))
    class_counts = dict(payments.groupBy("tx_fraud").count().collect())

    coefficients = {}
    if len(class_counts) == 2:
        train_df = payments.select(
            array_to_vector(F.array(*terms.values())).alias("features"),
            F.col("tx_fraud").alias("label"),
            F.when(F.col("tx_fraud") == 1, class_counts[0] / class_counts[1])
            .otherwise(1.0)
            .alias("weight"),
        )
        # MLlib halves the L2 penalty and, by default, applies it to standardised features.
        model = LogisticRegression(
            weightCol="weight",
            regParam=2 * penalty,
            standardization=False,
            tol=1e-10,
            maxIter=200,
        ).fit(train_df)
        coefficients = {
            "intercept": model.intercept,
            **dict(zip(terms, model.coefficients)),
        }

    names = list(coefficients)
    values = [float(value) for value in coefficients.values()]
    pairs = F.arrays_zip(
        F.lit(names).cast("array<string>"), F.lit(values).cast("array<double>")
    )
    return spark.tvf.inline(pairs).toDF("term", "coefficient")
