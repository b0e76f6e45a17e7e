"""Score incoming payments with a saved fraud model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txforge.domain import DEFAULT_RULES, DEFAULT_SEED, LAST_TRAINING_DAY, FraudRules
from txforge.functions.calendar import is_in_load_range
from txforge.models.classifiers import with_predictions
from txforge.models.detector import SCORING_COLUMNS, fit_detector
from txforge.models.features import build_payment_features, with_amount_ratio
from txforge.operators.labelling import label_payments
from txforge.sources.models import load_model, save_model
from txforge.sources.schemas import DOUBLE, INT, PAYMENT_SCHEMA, build_schema
from txforge.sources.tables import StreamingTableReader, TableReader
from txforge.sources.workspace import resolve_output_dir
from txforge.streaming.sinks import append_each_batch

_SCORED_PAYMENT_SCHEMA = build_schema(
    [PAYMENT_SCHEMA[name] for name in SCORING_COLUMNS], tx_fraud=INT, score=DOUBLE
)


def stream_score_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    last_training_day: int = LAST_TRAINING_DAY,
    seed: int = DEFAULT_SEED,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Score payments delivered after `last_training_day` on their amount and customer profile.

    Uses the latest model in `<output_dir>/model`. If none exists at the first non-empty batch, one
    is trained on the data delivered through that day and saved there, so scores are consistent
    across restarts. Until training data is available, no model is saved and payments score 0.
    """
    tables = TableReader(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir, "scored-stream")
    is_training = is_in_load_range(through=last_training_day)

    def prepare_model_input(transactions: DataFrame) -> DataFrame:
        labelled = label_payments(transactions, tables.reports, rules)
        return with_amount_ratio(labelled, tables.customers)

    saved_model = load_model(spark, f"{output_root}/model")

    def get_or_train_model() -> PipelineModel | None:
        nonlocal saved_model
        if (
            saved_model is None
            and not (train_df := tables.transactions.filter(is_training)).isEmpty()
        ):
            fitted_model = fit_detector(
                prepare_model_input(train_df), build_payment_features(rules), seed
            )
            saved_model = save_model(spark, fitted_model, f"{output_root}/model")
        return saved_model

    def score_batch(batch_df: DataFrame) -> DataFrame:
        model = saved_model or (None if batch_df.isEmpty() else get_or_train_model())
        if model is None:
            return prepare_model_input(batch_df).withColumn("score", F.lit(0.0))
        return with_predictions(prepare_model_input(batch_df), model)

    stream_df = StreamingTableReader(spark, data_dir).transactions.filter(~is_training)
    return append_each_batch(
        stream_df, score_batch, _SCORED_PAYMENT_SCHEMA, output_root
    )
