"""Datasets declared first and built later, in the order that their reads require.

A dataset is declared by a function whose parameters are named after the
datasets that it reads::

    book = Datasets()

    @book.materialized_view
    def loan_portfolio_summary(loans_silver):
        return reports.loan_portfolio_summary(loans_silver)

Declaring runs no function and reads nothing, not even a schema.  ``build``
then orders the datasets by what they read: streaming tables are appended to
from their stream until it is drained, views get a name for this session only,
and materialized views replace their stored contents whole.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..functions.classify import DateLike
from ..operators import reports, silver
from ..schemas import CUSTOMER_SCHEMA, DEPOSIT_SCHEMA, LOAN_SCHEMA
from .catalog import qualified, replace_report, temporary_view

STREAMING_TABLE, TEMPORARY_VIEW, MATERIALIZED_VIEW = "streaming_table", "temporary_view", "materialized_view"


@dataclass(frozen=True)
class Dataset:
    name: str
    kind: str
    reads: tuple[str, ...]
    define: Callable[..., DataFrame]


@dataclass
class Datasets:
    """What was declared, by name, in any order."""

    declared: dict[str, Dataset] = field(default_factory=dict)

    def _declare(self, kind: str, define: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        name = define.__name__
        if name in self.declared:
            raise ValueError(f"{name} is declared twice")
        self.declared[name] = Dataset(name, kind, tuple(inspect.signature(define).parameters), define)
        return define

    def streaming_table(self, define):
        """A stored table that keeps every row of the stream that ``define`` returns."""
        return self._declare(STREAMING_TABLE, define)

    def temporary_view(self, define):
        return self._declare(TEMPORARY_VIEW, define)

    def materialized_view(self, define):
        return self._declare(MATERIALIZED_VIEW, define)

    def in_order(self) -> list[Dataset]:
        """Every dataset after those that it reads."""
        unknown = {r for d in self.declared.values() for r in d.reads} - self.declared.keys()
        if unknown:
            raise ValueError(f"read but never declared: {', '.join(sorted(unknown))}")
        return [self.declared[name] for name in TopologicalSorter({d.name: d.reads for d in self.declared.values()}).static_order()]

    def build(self, spark: SparkSession, database: str, location: str) -> dict[str, DataFrame]:
        """Build every dataset; stored ones get their names in ``database`` and their files below ``location``."""
        built: dict[str, DataFrame] = {}
        for dataset in self.in_order():
            rows = dataset.define(*(built[name] for name in dataset.reads))
            if dataset.kind == STREAMING_TABLE:
                place = f"{location.rstrip('/')}/{dataset.name}"
                stream = rows.writeStream.option("checkpointLocation", f"{place}/checkpoint").option("path", f"{place}/rows")
                stream.trigger(availableNow=True).toTable(f"{database}.{dataset.name}").awaitTermination()
                built[dataset.name] = spark.table(qualified(database, dataset.name))
            elif dataset.kind == TEMPORARY_VIEW:
                built[dataset.name] = temporary_view(rows, dataset.name)
            else:
                built[dataset.name] = replace_report(rows, dataset.name, database, location)
        return built


def declare_book(spark: SparkSession, sources: dict[str, str], as_of: DateLike) -> Datasets:
    """The bank's ten datasets, from raw tables to reports.

    ``sources`` names the Parquet files of ``customers``, ``loans`` and
    ``deposits``, which are read as streams.
    """
    book = Datasets()

    def stream(name: str, schema: StructType) -> DataFrame:
        # A pattern that only this name matches: a stream reads a plain path as a folder, never as a file.
        path = sources[name].rstrip("/")
        return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")

    @book.materialized_view
    def customer_360(customers_silver, loans_silver, deposits_silver):
        return reports.customer_360(customers_silver, loans_silver, deposits_silver)

    @book.materialized_view
    def loan_portfolio_summary(loans_silver):
        return reports.loan_portfolio_summary(loans_silver)

    @book.materialized_view
    def loan_monthly_trends(loans_silver):
        return reports.loan_monthly_trends(loans_silver)

    @book.materialized_view
    def deposit_portfolio_summary(deposits_silver):
        return reports.deposit_portfolio_summary(deposits_silver)

    @book.temporary_view
    def customers_silver(customers_bronze):
        return silver.customers_silver(customers_bronze)

    @book.temporary_view
    def loans_silver(loans_bronze):
        return silver.loans_silver(loans_bronze, as_of)

    @book.temporary_view
    def deposits_silver(deposits_bronze):
        return silver.deposits_silver(deposits_bronze, as_of)

    @book.streaming_table
    def customers_bronze():
        return stream("customers", CUSTOMER_SCHEMA)

    @book.streaming_table
    def loans_bronze():
        return stream("loans", LOAN_SCHEMA)

    @book.streaming_table
    def deposits_bronze():
        return stream("deposits", DEPOSIT_SCHEMA)

    return book
