"""Train the detector on a generated dataset and evaluate it on observed payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txforge.domain import DEFAULT_RULES, DEFAULT_SEED, LAST_TRAINING_DAY, FraudRules
from txforge.models.classifiers import with_predictions
from txforge.models.detector import SCORING_COLUMNS, fit_detector, split_by_day
from txforge.models.features import (
    describe_with_label_delay,
    build_detector_features,
    with_amount_ratio,
    with_history_features,
)
from txforge.plans.generation.dataset import build_labelled_dataset
from txforge.sources import csv, files, layout, schemas
from txforge.sources.models import load_model, save_model
from txforge.sources.tables import TableReader
from txforge.sources.workspace import resolve_output_dir


def train_on_dataset(
    spark: SparkSession,
    dataset_dir: str,
    *,
    last_training_day: int = LAST_TRAINING_DAY,
    seed: int = DEFAULT_SEED,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Train a detector on the output of the generation jobs and score its test split.

    The model is saved as a new version in `<dataset_dir>/model`.
    """
    profile_reader = spark.read.schema(schemas.CUSTOMER_PROFILE_SCHEMA)
    customers = profile_reader.parquet(f"{dataset_dir}/{layout.CUSTOMER_LIST}")
    labelled_df = csv.read_labelled(
        spark, f"{dataset_dir}/{layout.LABELLED_TRANSACTIONS}"
    )
    features_df = with_history_features(
        with_amount_ratio(labelled_df, customers), rules
    )
    train_df, test_df = split_by_day(features_df, last_training_day)
    fitted_model = fit_detector(train_df, build_detector_features(rules), seed)
    model = save_model(spark, fitted_model, f"{dataset_dir}/model")
    return with_predictions(test_df, model).select(
        *SCORING_COLUMNS, "tx_fraud", "score"
    )


def train_on_generated_data(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    last_training_day: int = LAST_TRAINING_DAY,
    seed: int = DEFAULT_SEED,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Generate labelled payments, train only on those, and score the observed test split.

    The generated CSV is compressed because it makes up most of the job's output.
    """
    tables = TableReader(spark, data_dir)
    dataset_dir = resolve_output_dir(spark, output_dir, "dataset")
    build_labelled_dataset(
        spark, data_dir, output_dir=dataset_dir, seed=seed, rules=rules, compress=True
    )
    if not files.has_success_marker(
        spark, terminals_path := f"{dataset_dir}/{layout.TERMINAL_LIST}"
    ):
        files.write_parquet(tables.terminals, terminals_path, "overwrite")
    train_on_dataset(
        spark, dataset_dir, last_training_day=last_training_day, seed=seed, rules=rules
    )

    _, observed_df = split_by_day(
        describe_with_label_delay(tables, rules), last_training_day
    )
    scored_df = with_predictions(observed_df, load_model(spark, f"{dataset_dir}/model"))
    return scored_df.select(*SCORING_COLUMNS, "tx_fraud", "score")
