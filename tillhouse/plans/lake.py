"""The data lake, which persists tables derived from a source folder so that later jobs can reuse them."""

from __future__ import annotations

import hashlib
import threading
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse import __version__
from tillhouse.concurrency import map_concurrently
from tillhouse.errors import SourceError
from tillhouse.functions import parsing
from tillhouse.plans import demand, marts, silver, star
from tillhouse.plans.marts import MARTS
from tillhouse.settings import LAKE_DIR, PUBLISHED_DIR, get_pseudonym_secret
from tillhouse.sources import exports, storage
from tillhouse.sources.months import MONTH_COLUMN, MonthlyTable, with_month_column

# The public constants of these modules define the business rules, such as VAT, discount codes and thresholds.
RULE_MODULES = (parsing, silver, star, demand, marts)


class TableSpec(NamedTuple):
    """The build function and partition columns of a shared table."""

    build: Callable[[Lake], DataFrame]
    partition_by: Sequence[str] = ()


TABLE_SPECS = {
    "silver_sales": TableSpec(
        lambda lake: with_month_column(lake.cleaned_sales()), [MONTH_COLUMN]
    ),
    **{
        name: TableSpec(
            lambda lake, name=name: star.build_dimension(name, lake.sales())
        )
        for name in star.DIMENSIONS
    },
    "fact_sales": TableSpec(
        lambda lake: star.fact_sales(lake.sales(), **lake.tables(*star.DIMENSIONS)),
        [star.FACT_PARTITION],
    ),
    "analytics_inventory": TableSpec(
        lambda lake: marts.build_inventory_mart(lake.fact())
    ),
    "analytics_marketing": TableSpec(
        lambda lake: marts.build_marketing_mart(lake.sales())
    ),
    "analytics_logistics_alerts": TableSpec(
        lambda lake: marts.build_logistics_alerts_mart(lake.fact())
    ),
    "analytics_revenue_simulation": TableSpec(
        lambda lake: marts.build_revenue_uplift_mart(lake.table("analytics_marketing"))
    ),
    "analytics_clv_cac": TableSpec(lambda lake: marts.build_clv_cac_mart(lake.fact())),
}
GOLD_TABLES = (*star.STAR_TABLES, *MARTS)


class Lake:
    """Provides access to the sources in `source_dir` and the tables derived from them.

    Tables are stored at `<lake>/<snapshot>/<table>/<build>`. The snapshot name is a fingerprint of the raw sales
    files and the business rules, so jobs never read stale tables. Each build has its own folder and is visible
    only once committed, so rerunning an interrupted job builds only the missing tables.

    Once published sales exist, all tables derive from them instead of the raw sales. Deliveries update the
    published sales and erasure requests redact them; every such change starts a new snapshot.

    The lake root is set by `spark.tillhouse.lake.dir`. If unset, the lake is stored in the application's
    scratch space and lasts only as long as the application.
    """

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self._tables: dict[str, DataFrame] = {}
        self._locks = defaultdict(threading.Lock)

    def parsed(self, name: str) -> DataFrame:
        """Return all records of a raw source, flagging malformed ones. CSV is parsed once and cached as Parquet."""
        path = exports.get_source_path(self.spark, self.source_dir, name)
        if exports.is_parquet(path):
            return exports.parse_source(self.spark, self.source_dir, name)
        folder = f"{self._root}/parsed/{name}-{_digest(_serialise_rules(), storage.fingerprint(self.spark, path))}"
        with self._locks[name], storage.scratch_scope(self.spark):
            if (records := self._newest(folder)) is None:
                parsed = exports.parse_source(self.spark, self.source_dir, name)
                records = storage.write_table(
                    parsed, f"{folder}/{storage.generate_unique_name()}"
                )
                exports.warn_malformed_records(
                    name, exports.get_malformed_records({name: records}).count()
                )
            return records

    def has_source(self, name: str) -> bool:
        """Return whether the named source exists in the source folder."""
        try:
            exports.get_source_path(self.spark, self.source_dir, name)
        except SourceError:
            return False
        return True

    def source(self, name: str) -> DataFrame:
        """Return the well-formed records of a raw source."""
        return exports.filter_well_formed(self.parsed(name))

    def sources(self, *names: str) -> dict[str, DataFrame]:
        """Load several raw sources concurrently and return them keyed by name."""
        return dict(
            zip(names, map_concurrently(self.spark, self.source, names), strict=True)
        )

    def cleaned_sales(self) -> DataFrame:
        """Return the silver table's input: the published sales if they exist, otherwise freshly cleaned raw sales."""
        published = MonthlyTable(self.spark, self.published_dir)
        if published.exists():
            return silver.with_bookkeeping(published.read())
        return silver.clean_sales(self.source("sales_master"))

    def table(self, name: str) -> DataFrame:
        """Return a shared table from the lake, building it first if it is missing."""
        with self._locks[name]:
            if name not in self._tables:
                stored = self.stored(name)
                self._tables[name] = self.build(name) if stored is None else stored
            return self._tables[name]

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return several shared tables keyed by name, building missing ones concurrently."""
        return dict(
            zip(names, map_concurrently(self.spark, self.table, names), strict=True)
        )

    def sales(self) -> DataFrame:
        """Return the cleaned sales from the silver table."""
        return self.table("silver_sales")

    def fact(self) -> DataFrame:
        """Return the fact table of the star schema."""
        return self.table("fact_sales")

    def build(self, name: str) -> DataFrame:
        """Rebuild a shared table from its stored upstream tables, write it and return it."""
        spec = TABLE_SPECS[name]
        with storage.scratch_scope(self.spark):
            return self.publish(name, spec.build(self), spec.partition_by)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as the latest build of table `name` and return the stored table."""
        return storage.write_table(df, self.new_folder(name), partition_by)

    def stored(self, name: str) -> DataFrame | None:
        """Return the latest committed build of a table, or None if there is none."""
        return self._newest(f"{self.snapshot}/{name}")

    def stored_tables(self) -> dict[str, DataFrame]:
        """Return all tables stored in this snapshot by any job, keyed by name."""
        tables = {
            name: self.stored(name)
            for name in storage.children(self.spark, self.snapshot)
        }
        return {name: df for name, df in tables.items() if df is not None}

    def new_folder(self, name: str) -> str:
        """Return a unique path for a new build of table `name`."""
        return f"{self.snapshot}/{name}/{storage.generate_unique_name()}"

    @cached_property
    def published_dir(self) -> str:
        """The published sales path: `spark.tillhouse.published.dir` if set, otherwise a folder in the lake."""
        return (
            self.spark.conf.get(PUBLISHED_DIR, None)
            or f"{self._root}/published/{self._raw_state}"
        )

    @cached_property
    def snapshot(self) -> str:
        """The snapshot path for the current sales data, business rules and pseudonymisation secret."""
        published = MonthlyTable(self.spark, self.published_dir)
        sales_fingerprint = (
            published.fingerprint() if published.exists() else self._raw_state
        )
        return f"{self._root}/{_digest(_serialise_rules(), sales_fingerprint, get_pseudonym_secret(self.spark))}"

    @cached_property
    def _raw_state(self) -> str:
        fingerprint = storage.fingerprint(
            self.spark,
            exports.get_source_path(self.spark, self.source_dir, "sales_master"),
        )
        return _digest(fingerprint, get_pseudonym_secret(self.spark))

    @cached_property
    def _root(self) -> str:
        return (
            self.spark.conf.get(LAKE_DIR, None)
            or f"{storage.get_scratch_root(self.spark)}/lake"
        )

    def _newest(self, folder: str) -> DataFrame | None:
        builds = storage.list_committed_tables(self.spark, folder)
        return (
            storage.read_table(self.spark, f"{folder}/{builds[-1]}") if builds else None
        )


def _serialise_rules() -> str:
    constants = (
        (name, value) for module in RULE_MODULES for name, value in vars(module).items()
    )
    return repr(
        [
            __version__,
            *(item for item in constants if item[0].isupper() and len(item[0]) > 1),
        ]
    )


def _digest(*parts: str) -> str:
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]
