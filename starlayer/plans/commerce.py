"""The marketplace model: lazy raw, silver and gold DataFrames over one set of sources.

A :class:`Commerce` holds no data. Each table is a lazy DataFrame built on first use and reused
afterwards, so a report that needs silver orders in two places plans one scan of the raw export and
Catalyst sees one plan it can prune and push filters into. Nothing is persisted unless a job writes.

The silver layer can come either from the raw sources (computed) or from silver tables already
written to a lake (:meth:`Commerce.from_lake`).
"""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starlayer.plans import gold as G
from starlayer.plans.silver import SILVER_BY_NAME
from starlayer.plans.tables import spec_of
from starlayer.sources.lake import Lake
from starlayer.sources.raw import read_raw

GOLD_TABLES = ("dim_products", "dim_customers", "dim_sellers", "fact_sales", "fact_reviews", "fact_payments")


class Commerce:
    def __init__(
        self,
        spark: SparkSession,
        source_root: str | None,
        fmt: str = "parquet",
        silver_lake: Lake | None = None,
        silver_layer: str = "silver",
        gold_layer: str | None = None,
    ) -> None:
        self.spark = spark
        self.source_root = source_root
        self.fmt = fmt
        self.silver_lake = silver_lake
        self.silver_layer = silver_layer
        self.gold_layer = gold_layer
        self._cache: dict[tuple[str, str], DataFrame] = {}
        self._lock = threading.RLock()

    @classmethod
    def from_lake(cls, lake: Lake, layer: str = "silver", gold_layer: str | None = None) -> Commerce:
        """A model whose silver tables are read from ``lake`` instead of computed; with
        ``gold_layer``, the six stored gold tables are read from that layer as well."""
        return cls(lake.spark, None, silver_lake=lake, silver_layer=layer, gold_layer=gold_layer)

    def _memo(self, layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        key = (layer, name)
        with self._lock:
            if key not in self._cache:
                self._cache[key] = build()
            return self._cache[key]

    def raw(self, name: str) -> DataFrame:
        spec = spec_of(name)
        if self.source_root is None:
            raise ValueError("this model reads silver tables from a lake and has no raw sources")
        return self._memo("raw", name, lambda: read_raw(self.spark, self.source_root, spec, self.fmt))

    def prepared(self, name: str) -> DataFrame:
        """A silver table before its key step (after its parse, filter and join steps)."""
        table = SILVER_BY_NAME[name]
        return self._memo("prepared", name, lambda: table.prepared({n: self.raw(n) for n in table.inputs}))

    def silver(self, name: str) -> DataFrame:
        table = SILVER_BY_NAME[spec_of(name).name]
        if self.silver_lake is not None:
            return self._memo("silver", name, lambda: self.silver_lake.read(self.silver_layer, name))
        return self._memo("silver", name, lambda: table.clean({n: self.raw(n) for n in table.inputs}))

    def zip_locations(self) -> DataFrame:
        return self._memo("gold", "zip_locations", lambda: G.zip_locations(self.silver("geolocation")))

    def use_zip_locations(self, zips: DataFrame) -> None:
        """Use an already computed (for example checkpointed) zip location table."""
        self._cache[("gold", "zip_locations")] = zips

    def gold(self, name: str) -> DataFrame:
        builders: dict[str, Callable[[], DataFrame]] = {
            "dim_products": lambda: G.dim_products(self.silver("products")),
            "dim_customers": lambda: G.dim_customers(self.silver("customers"), self.zip_locations()),
            "dim_sellers": lambda: G.dim_sellers(self.silver("sellers"), self.zip_locations()),
            "fact_sales": lambda: G.fact_sales(self.silver("order_headers"), self.silver("order_items")),
            "fact_reviews": lambda: G.fact_reviews(self.silver("order_reviews")),
            "fact_payments": lambda: G.fact_payments(self.silver("order_payments")),
            "dim_dates": lambda: G.dim_dates(self.silver("order_headers")),
        }
        if name not in builders:
            raise KeyError(f"unknown gold table {name!r}")
        if self.gold_layer is not None and self.silver_lake is not None and name in GOLD_TABLES:
            lake, layer = self.silver_lake, self.gold_layer
            return self._memo("gold", name, lambda: lake.read(layer, name))
        return self._memo("gold", name, builders[name])


def over_sources(fn: Callable[[Commerce], DataFrame]) -> Callable[..., DataFrame]:
    """Turn a query over a :class:`Commerce` model into one over a folder of raw sources.

    The returned function takes ``(spark, source_root, fmt="parquet")``; the model-level function
    stays reachable as ``.over_model`` for callers that already hold a model (for example one reading
    silver tables from a lake).
    """

    @functools.wraps(fn)
    def run(spark: SparkSession, source_root: str, fmt: str = "parquet") -> DataFrame:
        return fn(Commerce(spark, source_root, fmt))

    setattr(run, "over_model", fn)
    return run
