"""Star schema joins that build the analytical view with the columns each report needs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from lapsemart.functions.dates import build_date_dimension, calendar_bounds, date_key
from lapsemart.functions.money import total
from lapsemart.operators.skew import skew_aware_join
from lapsemart.sources.warehouse import read_tables
from lapsemart.tables import DIM_CLIENTS, DIM_PRODUCTS, FCT_LAPSES


def lapse_totals() -> list[Column]:
    """Return the aggregates that most reports share: ``lapse_count`` and ``premium_total``."""
    return [
        count("*").alias("lapse_count"),
        total("premium_amount").alias("premium_total"),
    ]


def join_calendar(facts: DataFrame) -> DataFrame:
    """Join facts to the date dimension, dropping those without a matching date."""
    dates = build_date_dimension(facts.sparkSession).withColumnRenamed(
        "date_key", "lapse_date_key"
    )
    first_key, last_key = (
        date_key(lit(day)) for day in calendar_bounds(facts.sparkSession)
    )
    in_range = col("lapse_date_key").between(first_key, last_key)
    # Safe to broadcast: the date dimension has one row per day regardless of data volume.
    return facts.filter(in_range).join(broadcast(dates), "lapse_date_key")


class StarSchema(NamedTuple):
    """The fact table and the client and product dimensions, which grow with data volume."""

    facts: DataFrame
    clients: DataFrame
    products: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> StarSchema:
        return cls(*read_tables(spark, data_dir, FCT_LAPSES, DIM_CLIENTS, DIM_PRODUCTS))

    def lapses(
        self, client: Sequence[str] = (), product: Sequence[str] = ()
    ) -> DataFrame:
        """Inner join facts to dates, products and clients, adding the given dimension columns."""
        clients = self.clients.select("client_key", *client)
        df = self.product_lapses(*product)
        return skew_aware_join(df, clients, ["client_key"], "inner", skew_of=self.facts)

    def product_lapses(self, *product: str) -> DataFrame:
        """Return ``lapses`` without the client join, for reports that pre-aggregate by client."""
        products = self.products.select("product_key", *product)
        df = join_calendar(self.facts)
        return skew_aware_join(
            df, products, ["product_key"], "inner", skew_of=self.facts
        )
