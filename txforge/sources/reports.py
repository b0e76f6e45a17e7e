"""Container for the terminal and customer compromise reports, which are always used together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txforge.domain import CUSTOMER, EntityType
from txforge.functions.calendar import is_in_load_range


@dataclass(frozen=True)
class CompromiseReports:
    """Reports that each flag two ids as compromised starting on `start_day`."""

    terminals: DataFrame
    customers: DataFrame

    def of(self, entity: EntityType) -> DataFrame:
        """Return the reports for the given entity type."""
        return self.customers if entity == CUSTOMER else self.terminals

    def delivered(self, *, through: int, after: int | None = None) -> CompromiseReports:
        """Return the reports with `load_day <= through` and, if given, `load_day > after`."""
        in_range = is_in_load_range(through=through, after=after)
        return CompromiseReports(
            self.terminals.filter(in_range), self.customers.filter(in_range)
        )

    def listed(self, entity: EntityType, *columns: str) -> DataFrame:
        """Explode both id columns into one row per non-null id, keeping the given `columns`."""
        ids = F.explode(F.array(*entity.report_ids)).alias(entity.id)
        return (
            self.of(entity).select(ids, *columns).filter(F.col(entity.id).isNotNull())
        )

    def marks(self, entity: EntityType, *columns: str) -> DataFrame:
        """Return the reported ids with a non-null `start_day`. Duplicates are preserved."""
        return self.listed(entity, "start_day", *columns).filter(
            F.col("start_day").isNotNull()
        )
