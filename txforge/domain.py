"""Constants, entity types and fraud rules for the payment model."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Payment model constants. Ranges are half-open: [low, high).
PLANE_SIZE = 100.0
REACH_RADIUS = 5.0
MEAN_AMOUNT_RANGE = (5.0, 100.0)
STD_TO_MEAN_RATIO = 0.5
DAILY_RATE_RANGE = (0.0, 4.0)
START_DATE = date(2021, 12, 7)
SECONDS_PER_DAY = 86_400
TIME_OF_DAY_MEAN = 43_200
TIME_OF_DAY_STD = 20_000

DEFAULT_SEED = 42
DEFAULT_DAYS = 182
LAST_TRAINING_DAY = 140

# Number of days before a payment's fraud label becomes available.
LABEL_DELAY_DAYS = 7

# Fraud scenario codes. If several rules match, the highest code takes precedence.
GENUINE = 0
LARGE_AMOUNT = 1
COMPROMISED_TERMINAL = 2
COMPROMISED_CUSTOMER = 3
SCENARIOS = (GENUINE, LARGE_AMOUNT, COMPROMISED_TERMINAL, COMPROMISED_CUSTOMER)


@dataclass(frozen=True)
class EntityType:
    """An entity type (customer or terminal) and the column names it uses across all tables."""

    name: str
    id: str
    x: str
    y: str
    report_ids: tuple[str, str]


CUSTOMER = EntityType(
    "customer", "customer_id", "x_customer_id", "y_customer_id", ("cust_1", "cust_2")
)
TERMINAL = EntityType(
    "terminal", "terminal_id", "x_terminal_id", "y_terminal_id", ("ter_1", "ter_2")
)
ENTITY_TYPES = (CUSTOMER, TERMINAL)


@dataclass(frozen=True)
class FraudRules:
    """Parameters of the rules that label a payment as fraudulent.

    Attributes:
        terminal_days: Number of days a reported terminal stays compromised.
        customer_days: Number of days a reported card stays compromised.
        threshold: Amounts strictly above this value are always labelled as fraud.
        factor: Multiplier applied to amounts paid with a compromised card.
    """

    terminal_days: int = 28
    customer_days: int = 14
    threshold: float = 220.0
    factor: float = 5.0

    def __post_init__(self) -> None:
        if min(self.terminal_days, self.customer_days) < 1:
            raise ValueError("a compromise must last at least one day")

    def days(self, entity_type: EntityType) -> int:
        """Return the length of the compromise window for `entity_type`, in days."""
        return self.customer_days if entity_type == CUSTOMER else self.terminal_days


DEFAULT_RULES = FraudRules()
