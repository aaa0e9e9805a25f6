"""A spending limit applied line by line, as a table function for SQL."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql.types import BooleanType, DecimalType, Row, StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

MONEY = DecimalType(38, 2)


class WithinBudget:
    """The rows it is given with ``accepted`` and ``remaining``.

    Each partition starts with the whole budget.  A row whose ``points`` exceed what remains is refused and
    changes nothing; any other lowers the budget by them (negative points raise it).  Rows are taken one at a time, in
    the order that the query states, so a partition may be of any length.
    """

    def __init__(self) -> None:
        self.remaining: Decimal | None = None

    @staticmethod
    def analyze(rows: AnalyzeArgument, budget: AnalyzeArgument) -> AnalyzeResult:
        if not isinstance(rows.dataType, StructType) or "points" not in rows.dataType.names:
            raise ValueError("within_budget needs a table with a column points")
        return AnalyzeResult(StructType(rows.dataType.fields).add("accepted", BooleanType()).add("remaining", MONEY))

    def eval(self, rows: Row, budget: int) -> Iterator[tuple]:
        if self.remaining is None:
            self.remaining = Decimal(budget)
        accepted = rows["points"] <= self.remaining or rows["points"] < 0
        if accepted:
            self.remaining -= rows["points"]
        yield (*rows, accepted, self.remaining)


def register(spark: SparkSession) -> None:
    """Let the session's SQL call ``within_budget(TABLE(...) PARTITION BY ... ORDER BY ..., budget)``."""
    from pyspark.sql.functions import udtf

    spark.udtf.register("within_budget", udtf(WithinBudget))
