"""A parse result that separates accepted and rejected records."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rentlens.schemas import InputError
from rentlens.scratch import materialize


@dataclass(frozen=True)
class Parsed:
    """Parsed records whose ``problem`` column holds the rejection reason, or null if accepted."""

    rows: DataFrame
    accepted_columns: tuple[str, ...]
    rejected_columns: tuple[str, ...]

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(col("problem").isNull()).select(*self.accepted_columns)

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(col("problem").isNotNull()).select(
            *self.rejected_columns
        )

    def materialized(self) -> "Parsed":
        """Materialize the rows, so that reading ``accepted`` and ``rejected`` parses only once."""
        return replace(self, rows=materialize(self.rows, "parsed"))

    def raise_if_rejected(self) -> None:
        first_rejected = self.rejected.orderBy(*self.rejected_columns).first()
        if first_rejected:
            raise InputError(f"rejected record: {first_rejected.asDict()}")
