"""Market snapshot descriptors and the loader for one market's raw tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from roomlens.sources.readers import read_boundaries, read_declared, read_raw, read_reviews_or_empty
from roomlens.sources.schemas import RAW_SCHEMAS, SNAPSHOT_TABLES


class UnknownMarketError(KeyError):
    """Raised when a run names a market that is not registered."""


@dataclass(frozen=True)
class MarketSnapshot:
    """One market's scrape: its name, scrape date and a URI per raw table."""

    name: str
    as_of: dt.date
    uris: dict[str, str] = field(default_factory=dict)
    fmt: str | None = None

    def uri(self, table: str) -> str:
        try:
            return self.uris[table]
        except KeyError as exc:
            raise KeyError(f"market {self.name!r} has no {table!r} file") from exc


def snapshot_from_folder(name: str, folder: str, as_of: dt.date | str, suffix: str = ".parquet",
                         fmt: str | None = None) -> MarketSnapshot:
    """A snapshot whose tables are ``<folder>/<table><suffix>``."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    root = folder.rstrip("/")
    uris = {t: f"{root}/{t}{suffix}" for t in RAW_SCHEMAS}
    return MarketSnapshot(name=name, as_of=as_of, uris=uris, fmt=fmt)


class MarketRegistry:
    """Named market snapshots; an unknown name is rejected before any work."""

    def __init__(self, snapshots: list[MarketSnapshot] | None = None):
        self._by_name = {s.name: s for s in snapshots or []}

    def register(self, snapshot: MarketSnapshot) -> None:
        self._by_name[snapshot.name] = snapshot

    def get(self, name: str) -> MarketSnapshot:
        if name not in self._by_name:
            known = ", ".join(sorted(self._by_name)) or "none"
            raise UnknownMarketError(f"unknown market {name!r}; registered: {known}")
        return self._by_name[name]

    def names(self) -> list[str]:
        return sorted(self._by_name)


def load_market_tables(spark: SparkSession, snapshot: MarketSnapshot,
                       tables: tuple[str, ...] = SNAPSHOT_TABLES) -> dict[str, DataFrame]:
    """Load the snapshot's raw tables bound to their declared schemas.

    Reviews that cannot be read become an empty typed table; any other
    unreadable table fails the load.
    """
    out: dict[str, DataFrame] = {}
    for table in tables:
        uri = snapshot.uri(table)
        if table == "reviews":
            out[table] = read_reviews_or_empty(spark, uri, snapshot.fmt)
        elif table == "boundaries":
            out[table] = read_boundaries(spark, uri, snapshot.fmt)
        else:
            out[table] = read_declared(spark, uri, RAW_SCHEMAS[table], snapshot.fmt)
    return out


def read_market_table(spark: SparkSession, snapshot: MarketSnapshot, table: str) -> DataFrame:
    """One raw table exactly as stored, without binding or token nulling."""
    return read_raw(spark, snapshot.uri(table), snapshot.fmt)
