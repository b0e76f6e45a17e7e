"""Column expressions that apply the fraud rules to each payment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txforge.domain import (
    COMPROMISED_CUSTOMER,
    COMPROMISED_TERMINAL,
    GENUINE,
    LARGE_AMOUNT,
)


def fraud_scenario(
    customer_hit: Column, terminal_hit: Column, amount_hit: Column
) -> Column:
    """Return the first matching scenario: customer, terminal, then amount. Null counts as false."""
    return (
        F.when(customer_hit, COMPROMISED_CUSTOMER)
        .when(terminal_hit, COMPROMISED_TERMINAL)
        .when(amount_hit, LARGE_AMOUNT)
        .otherwise(GENUINE)
    )


def fraud_flag(scenario: Column) -> Column:
    """Return 1 for any fraud scenario and 0 for a genuine payment."""
    return (scenario != GENUINE).cast("int")


def labelled_amount(scenario: Column, amount: Column, factor: float) -> Column:
    """Multiply `amount` by `factor` for compromised-card payments, leaving others unchanged."""
    return F.when(scenario == COMPROMISED_CUSTOMER, amount * factor).otherwise(amount)
