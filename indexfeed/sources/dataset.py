"""Readers for the folder of input tables used by the named queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indexfeed import schemas
from indexfeed.operators import holdings
from indexfeed.operators.snapshots import snapshot_calendar
from indexfeed.streaming.runner import read_stream


@dataclass(frozen=True)
class Dataset:
    """Reads tables from ``<folder>/<table>.parquet`` (a file or a directory) with explicit schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def raw_holdings(self) -> DataFrame:
        return self._read("raw_holdings", schemas.RAW_SCHEMA)

    def landing_files(self) -> DataFrame:
        return self._read("landing_files", schemas.LANDING_SCHEMA)

    def index_definitions(self) -> DataFrame:
        return self._read("index_definitions", schemas.INDEX_DEFINITIONS_SCHEMA)

    def listings(self) -> DataFrame:
        return self._read("listings", schemas.LISTINGS_SCHEMA)

    def ticker_changes(self) -> DataFrame:
        return self._read("ticker_changes", schemas.TICKER_CHANGES_SCHEMA)

    def trading_days(self) -> DataFrame:
        return self._read("trading_days", schemas.TRADING_DAYS_SCHEMA)

    def closing_prices(self) -> DataFrame:
        return self._read("closing_prices", schemas.CLOSING_PRICES_SCHEMA)

    def share_splits(self) -> DataFrame:
        return self._read("share_splits", schemas.SHARE_SPLITS_SCHEMA)

    def observations(self) -> DataFrame:
        return holdings.observations(self.raw_holdings())

    def usable_observations(self) -> DataFrame:
        return holdings.usable_observations(self.raw_holdings())

    def positions(
        self, carry: Sequence[str] = (), by: Sequence[str] = schemas.SERIES_KEYS
    ) -> DataFrame:
        """Return positions with their weight and any additional columns listed in ``carry``."""
        return holdings.positions(self.raw_holdings(), carry, by=by)

    def portfolios(self, carry: Sequence[str] = ()) -> DataFrame:
        """Return each index's latest positions with their weight and any additional columns listed in ``carry``."""
        return holdings.portfolios(self.usable_observations(), carry=carry)

    def snapshot_calendar(self) -> DataFrame:
        return snapshot_calendar(self.usable_observations())

    def raw_stream(self) -> DataFrame:
        return self._stream("raw_holdings", schemas.RAW_SCHEMA)

    def landing_stream(self) -> DataFrame:
        return self._stream("landing_files", schemas.LANDING_SCHEMA)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _stream(self, table: str, schema: StructType) -> DataFrame:
        # The streaming file source requires a directory or a glob, so wrap the table name in braces to form a glob.
        return read_stream(self.spark, self.path(f"{{{table}}}"), schema)
