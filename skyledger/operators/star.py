"""The star schema used by analytics queries, and the dashboard's report filters."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.sums import Sums, with_aggregation_inputs
from skyledger.operators.skew import lookup_join
from skyledger.schemas import CITY_ATTRIBUTES, TABLE_KEYS


@dataclass(frozen=True)
class Slicers:
    """City filters and an inclusive date range. Fields left as None apply no filter."""

    city_ids: Collection[str] | None = None
    city_names: Collection[str] | None = None
    countries: Collection[str] | None = None
    start: date | None = None
    end: date | None = None

    def over_all_dates(self) -> Slicers:
        """Return a copy without the date range."""
        return replace(self, start=None, end=None)

    def over_all_cities(self) -> Slicers:
        """Return a copy without the city filters."""
        return Slicers(start=self.start, end=self.end)

    def has_city(self) -> Column:
        """Return a predicate that applies the city filters to the city dimension columns."""
        values_by_column = {
            "city_id": self.city_ids,
            "city_name": self.city_names,
            "country": self.countries,
        }
        predicate = F.lit(True)
        for column, values in values_by_column.items():
            if values is not None:
                predicate &= F.col(column).isin(list(values))
        return predicate

    def has_date(self) -> Column:
        """Return a predicate that checks whether ``full_date`` is within the date range."""
        predicate = F.lit(True)
        if self.start:
            predicate &= F.col("full_date") >= self.start
        if self.end:
            predicate &= F.col("full_date") <= self.end
        return predicate


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its two dimensions. Dimension filters propagate to the facts."""

    facts: DataFrame
    dim_city: DataFrame
    dim_date: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the three tables keyed by warehouse table name, dimensions first."""
        return dict(zip(TABLE_KEYS, (self.dim_date, self.dim_city, self.facts)))

    def sliced(self, filters: Slicers) -> StarSchema:
        """Apply ``filters``, adding predicates on the fact table's keys to enable file skipping."""
        facts = self.facts
        dates = self.dim_date.filter(filters.has_date())
        if filters.start or filters.end:
            min_key, max_key = dates.agg(F.min("date_key"), F.max("date_key")).first()
            facts = facts.filter(F.col("date_key").between(min_key, max_key))
        if filters.city_ids is not None:
            facts = facts.filter(F.col("city_id").isin(list(filters.city_ids)))
        return StarSchema(facts, self.dim_city.filter(filters.has_city()), dates)

    def with_cities(self, *attributes: str) -> DataFrame:
        """Inner join the facts to the city dimension, adding the given ``attributes``."""
        return lookup_join(
            self.facts, self.dim_city.select("city_id", *attributes), "city_id"
        )

    def with_dates(self, *attributes: str) -> DataFrame:
        """Inner join the facts to the date dimension, adding the given ``attributes``."""
        return lookup_join(
            self.facts, self.dim_date.select("date_key", *attributes), "date_key"
        )

    def joined(self) -> DataFrame:
        """Inner join the facts to both dimensions, keeping all columns of the three tables."""
        date_cols = self._calendar_columns()
        joined_df = lookup_join(self.with_dates(*date_cols), self.dim_city, "city_id")
        return joined_df.select(*self.facts.columns, *CITY_ATTRIBUTES, *date_cols)

    def aggregate(self, by: Sequence[str], *sums: Sums) -> DataFrame:
        """Compute ``total_records`` and ``sums`` of the joined facts, grouped by dimension columns.

        Facts are pre-aggregated per city before the city dimension join, so that join sees at
        most one row per city and date, however many facts a city has.
        """
        date_cols = [name for name in by if name in self.dim_date.columns]
        per_city = (
            with_aggregation_inputs(self.with_dates(*self._calendar_columns()), *sums)
            .groupBy("city_id", *date_cols)
            .agg(
                F.count("*").alias("total_records"),
                *(expr for measure in sums for expr in measure.of_readings()),
            )
            .join(self.dim_city, "city_id")
        )
        if "city_id" in by:
            return per_city.drop(*(name for name in CITY_ATTRIBUTES if name not in by))
        return per_city.groupBy(*by).agg(*rollup_aggregates(*sums))

    def _calendar_columns(self) -> list[str]:
        return [name for name in self.dim_date.columns if name != "date_key"]


def rollup_aggregates(*sums: Sums) -> list[Column]:
    """Return aggregate expressions that roll ``StarSchema.aggregate`` up to a coarser grain."""
    total_records = F.coalesce(F.sum("total_records"), F.lit(0)).alias("total_records")
    return [total_records, *(expr for measure in sums for expr in measure.of_sums())]
