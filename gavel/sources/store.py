"""Storage layout for a deployment's tables and streaming checkpoints."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gavel import schemas
from gavel.session import scratch_path
from gavel.sources import files
from gavel.sources.tables import (
    AppendOnlyTable,
    CompactableTable,
    DailyTable,
    Table,
    VersionedTable,
)

_ALL_FILES = 2**31 - 1
_LANDING_NAME = re.compile(r"(\d{4})-(typed|text)")
_CURATED_ORDER = ("product", "payment_method", "event_time")


@dataclass(frozen=True)
class Job:
    """A streaming job's paths: its Spark ``checkpoint``, and ``records`` for metadata that survives checkpoint loss."""

    checkpoint: str
    records: str


@dataclass(frozen=True)
class Landing:
    """One generation of the landing zone: a raw table, its dead letters and the progress of their loaders."""

    spark: SparkSession
    folder: str
    generation: int = 1
    as_text: bool = False

    @classmethod
    def newest(cls, spark: SparkSession, folder: str) -> "Landing":
        """Return the latest generation in ``folder``, defaulting to a typed first generation."""
        matches = list(
            filter(None, map(_LANDING_NAME.fullmatch, files.list_names(spark, folder)))
        )
        if not matches:
            return cls(spark, folder)
        generation, schema_type = matches[-1].groups()
        return cls(spark, folder, int(generation), schema_type == "text")

    def check_current(self) -> None:
        """Raise if a reset has superseded this generation, since data written to it would never be read."""
        if Landing.newest(self.spark, self.folder).generation > self.generation:
            raise RuntimeError(f"{self.path} was superseded by a reset.")

    @property
    def path(self) -> str:
        """The generation's directory, whose name encodes the schema type."""
        return (
            f"{self.folder}/{self.generation:04d}-{'text' if self.as_text else 'typed'}"
        )

    @property
    def raw(self) -> CompactableTable:
        """Messages that matched the raw schema, before cleaning."""
        return CompactableTable(
            self.spark,
            f"{self.path}/raw",
            schemas.RAW_TEXT if self.as_text else schemas.RAW,
        )

    @property
    def dead_letters(self) -> AppendOnlyTable:
        """Messages that did not match the raw schema."""
        return AppendOnlyTable(
            self.spark, f"{self.path}/dead_letters", schemas.DEAD_LETTERS
        )

    @property
    def replayed(self) -> AppendOnlyTable:
        """Replayed dead letters and their outcomes."""
        return AppendOnlyTable(self.spark, f"{self.path}/replayed", schemas.REPLAYED)

    @property
    def quarantine(self) -> AppendOnlyTable:
        """Dead letters that a replay could not repair."""
        return AppendOnlyTable(
            self.spark, f"{self.path}/quarantine", schemas.DEAD_LETTERS
        )

    def job(self, name: str) -> Job:
        """Return the checkpoint and metadata paths for the stream ``name`` in this generation."""
        return Job(f"{self.path}/checkpoints/{name}", f"{self.path}/jobs/{name}")


class Store:
    """The tables under ``root``. Each table is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.messages = AppendOnlyTable(spark, self.path("messages"), schemas.MESSAGES)
        self.rejects = AppendOnlyTable(spark, self.path("rejects"), schemas.REJECTS)
        self.requests = AppendOnlyTable(spark, self.path("requests"), schemas.REQUESTS)
        self.instruments = VersionedTable(
            spark, self.path("instruments"), schemas.INSTRUMENTS
        )
        self.customers = VersionedTable(
            spark, self.path("customers"), schemas.CUSTOMERS
        )
        self.history = VersionedTable(spark, self.path("history"), schemas.CLEAN)
        self.clean = DailyTable(spark, self.path("clean"), schemas.MERGED)
        self.curated = DailyTable(
            spark, self.path("curated"), schemas.CURATED, cluster_by=_CURATED_ORDER
        )
        self.product_mart = VersionedTable(
            spark, self.path("mart_product"), schemas.PRODUCT_MART
        )
        self.payment_mart = VersionedTable(
            spark, self.path("mart_payment_method"), schemas.PAYMENT_MART
        )
        self.minute_mart = DailyTable(
            spark, self.path("mart_minute_flow"), schemas.MINUTE_MART, dated_by="minute"
        )
        self.daily_sums = VersionedTable(
            spark, self.path("daily_sums"), schemas.DAILY_SUMS
        )
        self.run_log = AppendOnlyTable(spark, self.path("run_log"), schemas.RUN_LOG)
        self.rebuilds = files.Journal(spark, self.path("rebuilds"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Return a new, empty store in the cluster's shared directory."""
        return cls(spark, scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        """Return the directory of the table ``name``."""
        return f"{self.root}/{name}"

    def job(self, name: str) -> Job:
        """Return the checkpoint and metadata paths for the stream ``name``."""
        return Job(self.path(f"checkpoints/{name}"), self.path(f"jobs/{name}"))

    def superseded(self) -> list[str]:
        """List obsolete directories, which are safe to delete once running queries have finished."""
        current = self.landing()
        generations = (
            f"{current.folder}/{name}"
            for name in files.list_names(self.spark, current.folder)
        )
        tables = (
            table for table in vars(self).values() if isinstance(table, VersionedTable)
        )
        return [path for path in generations if path < current.path] + [
            path for t in tables for path in t.superseded()
        ]

    def landing(self) -> Landing:
        """Return the current generation of the landing zone."""
        return Landing.newest(self.spark, self.path("landing"))

    def arrivals(self) -> DataFrame:
        """Return a stream that reads all new raw rows in one micro-batch, across current and future generations."""
        all_generations = Table(
            self.spark,
            self.path("landing/*/raw"),
            schemas.schema(product=schemas.STRING),
        )
        return all_generations.stream(files_per_batch=_ALL_FILES)

    def open_landing(self, as_text: bool) -> Landing:
        """Atomically reset the raw and dead-letter tables by starting an empty generation.

        The previous generation is no longer read, but its files remain until the store's owner deletes them.
        """
        landing = Landing(
            self.spark, self.path("landing"), self.landing().generation + 1, as_text
        )
        landing.raw.create()
        return landing
