"""Generate profiles, payments and compromise reports. Output is deterministic for a given seed."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txforge.domain import (
    CUSTOMER,
    DAILY_RATE_RANGE,
    DEFAULT_SEED,
    MEAN_AMOUNT_RANGE,
    START_DATE,
    PLANE_SIZE,
    STD_TO_MEAN_RATIO,
    TERMINAL,
    TIME_OF_DAY_MEAN,
    TIME_OF_DAY_STD,
    EntityType,
)
from txforge.functions.calendar import event_time, is_within_day
from txforge.functions.draws import KeyedRandom
from txforge.operators.joins import lookup
from txforge.operators.ordering import number_rows
from txforge.operators.reach import paginate_terminals
from txforge.operators.rows import repeat_in_place, replicate_rows
from txforge.sources import schemas

# Payments are generated in batches (`lot`): one customer, one block of days, at most a few hundred rows.
_DAYS_PER_BATCH = 32
_PAYMENTS_PER_BATCH = 500
_BATCHES_PER_CHUNK = 256


def generate_terminal_profiles(
    ids_df: DataFrame, plane_size: float = PLANE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each `terminal_id` a uniformly random position on a square plane."""
    return ids_df.select(TERMINAL.id, *_position(TERMINAL, plane_size, seed))


def generate_customer_profiles(
    ids_df: DataFrame, plane_size: float = PLANE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each `customer_id` a position on a square plane, amount statistics and a daily rate."""
    rng = KeyedRandom(seed, CUSTOMER.id)
    mean_amount = rng.uniform("mean amount", *MEAN_AMOUNT_RANGE)
    return ids_df.select(
        CUSTOMER.id,
        *_position(CUSTOMER, plane_size, seed),
        mean_amount.alias("mean_amount"),
        (mean_amount * STD_TO_MEAN_RATIO).alias("std_amount"),
        rng.uniform("daily rate", *DAILY_RATE_RANGE).alias("mean_nb_tx_per_day"),
    )


def generate_payments(
    customer_list_df: DataFrame,
    n_days: int,
    start_date: date = START_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate payments for days 1 to `n_days` from profiles with `available_terminals`."""
    return generate_payments_from_pages(
        paginate_terminals(customer_list_df.filter(is_valid_profile())),
        n_days,
        start_date,
        seed,
    )


def is_valid_profile() -> Column:
    """Return whether a customer profile can generate payments."""
    return F.expr("mean_nb_tx_per_day > 0 AND mean_amount > 0 AND std_amount >= 0")


def generate_payments_from_pages(
    pages_df: DataFrame,
    n_days: int,
    start_date: date = START_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate payments from valid profiles, splitting each daily rate across terminal pages.

    A customer's daily payment count is Poisson distributed. One count is sampled per batch, and
    its payments are assigned uniformly to the batch's days. By Poisson splitting and superposition
    this gives the same distribution, at a cost proportional to payments rather than days. Very
    active customers get several batches per block of days, spread across tasks. Increasing
    `n_days` leaves earlier days unchanged.

    Payments whose time falls outside the day are dropped, not resampled.
    """
    terminal_ids = F.col("terminals")
    mean = F.col("mean_amount")
    std = F.col("std_amount")
    page_rate = F.col("mean_nb_tx_per_day") * (
        F.size(terminal_ids) / F.col("n_available")
    )

    batch_keys = (CUSTOMER.id, "page", "lot")
    batches_per_block = F.ceil(page_rate * _DAYS_PER_BATCH / _PAYMENTS_PER_BATCH)
    n_batches = batches_per_block * math.ceil(n_days / _DAYS_PER_BATCH)
    batches_df = replicate_rows(pages_df, n_batches, "lot", _BATCHES_PER_CHUNK)
    batches_df = batches_df.withColumn(
        "lot_mean", page_rate * _DAYS_PER_BATCH / batches_per_block
    )
    batch_size = KeyedRandom(seed, *batch_keys).poisson("lot size", F.col("lot_mean"))
    first_day = F.floor((F.col("lot") - 1) / batches_per_block) * _DAYS_PER_BATCH + 1
    batches_df = batches_df.withColumns(
        {"lot_size": batch_size, "first_day": first_day}
    )

    rng = KeyedRandom(seed, *batch_keys, "ordinal")
    day = F.col("tx_time_days")
    second = F.col("tx_time_seconds")
    payment_struct = F.struct(
        (F.col("first_day") + rng.index("day", _DAYS_PER_BATCH))
        .cast("int")
        .alias("tx_time_days"),
        sample_time_of_day(rng).alias("tx_time_seconds"),
        sample_amount(rng, mean, std).alias("tx_amount"),
        rng.element("terminal", terminal_ids).alias("terminal_id"),
    )
    # `inline` blocks predicate pushdown, which would recompute the samples for each filter condition.
    return (
        repeat_in_place(batches_df, F.col("lot_size"), "ordinal")
        .select(CUSTOMER.id, F.inline(F.array(payment_struct)))
        .filter((day <= n_days) & is_within_day(second))
        .withColumn("tx_datetime", event_time(day, second, start_date))
        .select(*schemas.PAYMENT_SCHEMA.names)
    )


def sample_amount(rng: KeyedRandom, mean: Column, std: Column) -> Column:
    """Sample a normally distributed amount, falling back to uniform(0, 2 * mean) if not positive."""
    amount = rng.normal("amount", mean, std)
    return F.when(amount > 0, amount).otherwise(
        rng.uniform("fallback amount", high=2 * mean)
    )


def sample_time_of_day(rng: KeyedRandom) -> Column:
    """Sample an integer second, normally distributed around noon. About 3% fall outside the day."""
    return F.rint(rng.normal("time of day", TIME_OF_DAY_MEAN, TIME_OF_DAY_STD)).cast(
        "int"
    )


def generate_compromise_reports(
    profiles_df: DataFrame,
    entity_type: EntityType,
    n_days: int,
    seed: int = DEFAULT_SEED,
    reports_per_day: int = 1,
) -> DataFrame:
    """Generate `reports_per_day` reports (start_day and two ids) for each of days 1 to `n_days`.

    Both ids are sampled uniformly from `profiles_df`; an empty input gives no reports. On a
    collision, the second id advances to the next larger one, wrapping around to the smallest.
    Reports are independent, so increasing `reports_per_day` or `n_days` only adds reports, and
    the same id may appear in several of them.
    """
    if reports_per_day < 0:
        raise ValueError(f"a day cannot have {reports_per_day} reports")
    n_ids = profiles_df.count()
    days_df = profiles_df.sparkSession.range(1, n_days + 1 if n_ids else 1)
    days_df = days_df.select(F.col("id").cast("int").alias("start_day"))
    report_keys = ("start_day", "report_no")
    rng = KeyedRandom(seed, *report_keys)
    first_index, second_index = (
        rng.index(name, n_ids) for name in entity_type.report_ids
    )
    second_index = F.when(
        second_index == first_index, (second_index + 1) % n_ids
    ).otherwise(second_index)
    sampled_indices_df = repeat_in_place(
        days_df, F.lit(reports_per_day), "report_no"
    ).select(
        *report_keys,
        F.posexplode(F.array(first_index + 1, second_index + 1)).alias(
            "slot", "position"
        ),
    )

    numbered_ids_df = number_rows(
        profiles_df.select(entity_type.id), [entity_type.id], "position"
    )
    id_aggs = (
        F.max(F.when(F.col("slot") == slot, F.col(entity_type.id))).alias(name)
        for slot, name in enumerate(entity_type.report_ids)
    )
    sampled_ids_df = lookup(numbered_ids_df, sampled_indices_df, ["position"], "inner")
    return sampled_ids_df.groupBy(*report_keys).agg(*id_aggs).drop("report_no")


def _position(entity_type: EntityType, plane_size: float, seed: int) -> list[Column]:
    rng = KeyedRandom(seed, entity_type.id)
    return [
        rng.uniform(axis, high=plane_size).alias(axis)
        for axis in (entity_type.x, entity_type.y)
    ]
