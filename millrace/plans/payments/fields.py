"""The payment schema and the calendar columns derived from its hour counter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMN_TYPES = {
    "step": "int",
    "txn_type": "string",
    "amount": "double",
    "nameorig": "string",
    "oldbalanceorg": "double",
    "newbalanceorig": "double",
    "namedest": "string",
    "oldbalancedest": "double",
    "newbalancedest": "double",
    "isfraud": "int",
    "isflaggedfraud": "int",
    "booked_at": "timestamp_ntz",
}
SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items())
NUMERIC_COLUMNS = [
    name for name, data_type in COLUMN_TYPES.items() if data_type in ("int", "double")
]
CALENDAR_COLUMNS = ["days", "hours", "day_trans"]


def with_calendar(payments: DataFrame) -> DataFrame:
    """Add ``days``, ``hours`` and ``day_trans`` from the hour counter ``step``.

    ``days`` is ``step`` modulo 7, not the day of the week. ``day_trans`` is rounded to the nearest
    day (half to even), so afternoon hours are assigned to the following day.
    """
    step = F.col("step")
    return payments.withColumns(
        {
            "days": F.pmod(step, F.lit(7)),
            "hours": F.pmod(step, F.lit(24)),
            "day_trans": F.rint(step / 24).cast("int"),
        }
    )
