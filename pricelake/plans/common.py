"""Shared wiring for jobs over one input folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pricelake import config
from pricelake.operators import fact as fact_ops
from pricelake.operators import fetches
from pricelake.sources.tables import Inputs, landing
from pricelake.sources.warehouse import Warehouse
from pricelake.storage import Versions, workspace
from pricelake.streaming.slice_refresh import SliceRefresh


class Job:
    """Inputs, output folders and lazily built frames for one input folder."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source
        self.inputs = Inputs(spark, source)

    def path(self, *parts: str) -> str:
        """A folder under this input's share of ``spark.checkpoint.dir``."""
        return workspace(self.spark, self.source, *parts)

    def versions(self, name: str) -> Versions:
        """The versions of a dataset that jobs over this input replace as a whole."""
        return Versions(self.spark, self.path(name))

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse.for_source(self.spark, self.source)

    def lake_refresh(self, name: str = "daily_lake") -> SliceRefresh:
        """A lake that lasts across runs and has its own progress; see ``refreshed_lake``."""
        return SliceRefresh(
            self.spark, lambda: self.inputs.fetch_runs, self.path(name, "bars"), self.path(name, "state")
        )

    def refreshed_lake(self) -> SliceRefresh:
        """The daily lake after it has taken in every bar file that no earlier run has."""
        refresh = self.lake_refresh()
        refresh.run(landing(self.source, "daily_bars"))
        return refresh

    def current_bars(self) -> DataFrame:
        return fetches.current_bars(self.inputs.fetch_runs, self.inputs.daily_bars)

    def enriched(self) -> DataFrame:
        return fact_ops.enrich(self.current_bars(), self.inputs.members)

    def price_fact(self) -> DataFrame:
        return fact_ops.price_fact(self.current_bars(), self.inputs.members, config.BASE_DATE)

    def member_returns(self) -> DataFrame:
        """The fact's rows without moving means, for reports that only need returns."""
        return fact_ops.member_returns(self.enriched(), config.BASE_DATE)

    def basket(self) -> DataFrame:
        return fact_ops.basket_tickers(self.inputs.watchlists, config.BASKET_LIST)

    def basket_fact(self) -> DataFrame:
        """The basket's fact rows. Bars are restricted to the basket before the
        windows, which is exact because every fact column is per ticker."""
        basket_bars = fact_ops.restrict_to_basket(self.current_bars(), self.basket())
        return fact_ops.price_fact(basket_bars, self.inputs.members, config.BASE_DATE)
