"""Row validation that records a reject reason instead of silently dropping rows.

A validated DataFrame has a ``reject_reason`` column, which is null for valid rows.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from marketlake.functions.times import truncate_to_millis, time_literal
from marketlake.functions.trades import BUY, SELL
from marketlake.functions.values import holds
from marketlake.schemas import TableSpec

REJECT_REASON_COLUMN = "reject_reason"

# Main table constraints: the only nullable column, and the columns that default to the load time.
_NULLABLE_COLUMNS = ("resolution_time",)
_LOAD_TIME_COLUMNS = ("ingested_at", "updated_at")


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    (first_name, first_check), *remaining_checks = checks.items()
    reason = when(~holds(first_check), first_name)
    for name, check in remaining_checks:
        reason = reason.when(~holds(check), name)
    return reason


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of the given columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the reject reason column."""
    return validated.filter(col(REJECT_REASON_COLUMN).isNull()).drop(
        REJECT_REASON_COLUMN
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their reject reasons."""
    return validated.filter(col(REJECT_REASON_COLUMN).isNotNull())


def count_reject_reasons(rejects: DataFrame) -> dict[str, int]:
    """Count rejected rows by reason. There are few distinct reasons, so collecting is safe."""
    return dict(rejects.groupBy(REJECT_REASON_COLUMN).count().collect())


def with_ingested_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the load time as ``ingested_at``."""
    return df.withColumn("ingested_at", truncate_to_millis(time_literal(now)))


def conform_to_schema(
    df: DataFrame, spec: TableSpec, now: datetime | None = None
) -> DataFrame:
    """Cast rows to a main table's schema and validate them against its constraints.

    Timestamps are truncated to milliseconds, and missing load-time columns default to ``now``.
    The reject reason is ``missing_value`` for a null in a required column, or ``bad_side`` for a
    side other than ``BUY`` or ``SELL``. Extra input columns are preserved.
    """

    def cast_column(name: str, data_type: str) -> Column:
        use_default = name in _LOAD_TIME_COLUMNS and name not in df.columns
        value = (time_literal(now) if use_default else col(name)).cast(data_type)
        return (truncate_to_millis(value) if data_type == "timestamp" else value).alias(
            name
        )

    checks = {
        "missing_value": all_not_null(
            [name for name in spec.columns if name not in _NULLABLE_COLUMNS]
        )
    }
    if "side" in spec.columns:
        checks["bad_side"] = col("side").isin(BUY, SELL)
    conformed = df.select(
        *[cast_column(name, data_type) for name, data_type in spec.columns.items()],
        *[name for name in df.columns if name not in spec.columns],
    )
    return conformed.withColumn(REJECT_REASON_COLUMN, first_failed_check(**checks))
