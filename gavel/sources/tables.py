"""Parquet tables with explicit schemas, and their write strategies.

Writes are staged and then committed with a single rename, so a failed job leaves the last committed data readable.
Committed files are never moved or deleted, so readers are isolated from concurrent writes.
"""

import re
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from gavel.functions import clock
from gavel.functions.sql import is_one_of, literal
from gavel.sources import files
from gavel.sources.scans import file_stream, empty_dataframe, ensure_parallelism

_LOAD_FOLDER = "load="
_WRITE_FOLDER = "write="
_DAY_FOLDER = "event_date="
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"
_BATCH_NUMBER = re.compile(r"(?<=-)\d{10}$")


def _generate_unique_name() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex}"


def _table_reference_sql(spark: SparkSession, file_format: str, path: str) -> str:
    return f"{file_format}.`{files.qualify_path(spark, path).replace('`', '``')}`"


def _write_by_day(
    df: DataFrame,
    path: str,
    timestamp_col: str,
    sort_cols: Sequence[str] = (),
    range_partitioned: bool = False,
) -> list[str]:
    """Write ``df`` partitioned by the UTC date of ``timestamp_col`` and return the dates written.

    Rows are rebalanced so that small partitions get one file and large ones get several. If ``df`` is already
    ``range_partitioned`` by time, the shuffle is skipped and each date gets one file per overlapping range.
    """
    dated_df = df.withColumn("event_date", expr(clock.utc_date(timestamp_col)))
    if not range_partitioned:
        dated_df = dated_df.hint("rebalance", "event_date")
    dated_df.sortWithinPartitions("event_date", *sort_cols).write.parquet(
        path, partitionBy="event_date"
    )
    return [
        day
        for day in files.list_names(df.sparkSession, path, after=_DAY_FOLDER)
        if day != _NO_DAY
    ]


@dataclass(frozen=True)
class Table:
    """A table backed by a Parquet file or directory."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read a snapshot of the table; call again to see later writes. Raise if the table does not exist."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(self.schema.names)
        )

    def read_or_empty(self) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        return (
            self.read() if self.exists() else empty_dataframe(self.spark, self.schema)
        )

    def read_for_parsing(self) -> DataFrame:
        """Like :meth:`read`, but repartition if needed to parallelize parsing."""
        return ensure_parallelism(self.read())

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that processes each existing and new file once."""
        reader = file_stream(self.spark, files_per_batch).schema(self.schema)
        return reader.parquet(files.as_stream_source(self.spark, self.path))

    def as_sql(self) -> str:
        """Return the table as a subquery. Spark resolves its paths on every read, so a view over it stays current."""
        return f"(SELECT {', '.join(self.schema.names)} FROM {_table_reference_sql(self.spark, 'parquet', self.path)})"

    def path_aside(self, purpose: str) -> str:
        """Return a unique path in the sibling directory ``_<purpose>``, which Spark's readers ignore."""
        parent, _, name = files.qualify_path(self.spark, self.path).rpartition("/")
        return f"{parent}/_{purpose}/{name}-{_generate_unique_name()}"

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(self.schema.names).to(self.schema)

    def _read_folders(self, names: Sequence[str], root: str | None = None) -> DataFrame:
        if not names:
            return empty_dataframe(self.spark, self.schema)
        root = root or self.path
        reader = self.spark.read.schema(self.schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{name}" for name in names)).selectExpr(
            self.schema.names
        )


@dataclass(frozen=True)
class AppendOnlyTable(Table):
    """An append-only table of named loads, each committed atomically and at most once.

    Unlike Spark's streaming file sink, it can be one of several outputs of a micro-batch, and streams, backfills
    and replays can all append to it.
    """

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.loads():
            self.append(empty_dataframe(self.spark, self.schema), load="created")

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append ``df``, skipping the write if ``load`` has already been committed."""
        load = load or uuid.uuid4().hex
        if not self.has_load(load):
            staging_path = self.path_aside("incoming")
            self._conformed(df).write.parquet(staging_path)
            files.rename(self.spark, staging_path, f"{self.path}/{_LOAD_FOLDER}{load}")

    def has_load(self, load: str) -> bool:
        """Return whether ``load`` has been committed."""
        return files.exists(self.spark, f"{self.path}/{_LOAD_FOLDER}{load}")

    def loads(self) -> list[str]:
        """Return the sorted names of all committed loads."""
        return files.list_names(self.spark, self.path, after=_LOAD_FOLDER)

    def loads_after(self, bookmark: Mapping[str, str]) -> list[str]:
        """Return the loads committed after ``bookmark`` (see :func:`build_bookmark`)."""
        return [
            load
            for load in self.loads()
            if load > bookmark.get(_BATCH_NUMBER.sub("", load), "")
        ]

    def read_loads(self, *loads: str) -> DataFrame:
        """Read only the given loads."""
        return self._read_folders([f"{_LOAD_FOLDER}{load}" for load in loads])


def build_bookmark(loads: Iterable[str]) -> dict[str, str]:
    """Reduce ``loads`` to a high-water mark per stream. Batches commit in order, so only the latest is needed."""
    return {_BATCH_NUMBER.sub("", load): load for load in sorted(loads)}


@dataclass(frozen=True)
class CompactableTable(AppendOnlyTable):
    """An append-only table whose batch reads combine a compacted base with the loads committed after it.

    Streams keep reading the original loads, so compaction never causes them to reprocess rows.
    """

    def read(self) -> DataFrame:
        """Read the compacted base, if any, and all subsequent loads."""
        compaction = self._compactions.last()
        if not compaction:
            return super().read()
        return (
            self._table_at(compaction)
            .read()
            .union(self.read_loads(*self.loads_after(compaction["bookmark"])))
        )

    def read_for_parsing(self) -> DataFrame:
        """Like :meth:`read`, but repartition an uncompacted table if needed to parallelize parsing."""
        return self.read() if self._compactions.last() else super().read_for_parsing()

    def as_sql(self) -> str:
        """Return the table as a subquery. It stays correct after later compactions but does not benefit from them."""
        compaction = self._compactions.last()
        if not compaction:
            return super().as_sql()
        bounds = compaction["bookmark"].items()
        ranges = [
            f"load BETWEEN {literal(prefix)} AND {literal(last)}"
            for prefix, last in bounds
            if prefix != last
        ]
        is_compacted = " OR ".join(
            [is_one_of("load", compaction["bookmark"].values()), *ranges]
        )
        query = f"SELECT {', '.join(self.schema.names)} FROM {_table_reference_sql(self.spark, 'parquet', self.path)}"
        return f"({self._table_at(compaction).as_sql()} UNION ALL {query} WHERE NOT ({is_compacted}))"

    def parts(self) -> tuple[list[DataFrame], dict[str, str]]:
        """Return the scans that make up the current table and a bookmark of the loads they cover."""
        base = self._compactions.last()
        loads = self.loads_after(base.get("bookmark", {}))
        scans = [self._table_at(base).read()] if base else []
        return scans + ([self.read_loads(*loads)] if loads else []), base.get(
            "bookmark", {}
        ) | build_bookmark(loads)

    def new_base_path(self) -> str:
        """Return a unique path for a new compacted base."""
        return f"{self.path}_compacted/rows/{_generate_unique_name()}"

    def adopt(self, base_path: str, bookmark: Mapping[str, str]) -> None:
        """Commit a compaction, so that reads use ``base_path`` instead of the loads up to ``bookmark``."""
        self._compactions.add(base=base_path.rpartition("/")[2], bookmark=bookmark)

    @property
    def _compactions(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.path}_compacted/versions")

    def _table_at(self, compaction: dict) -> Table:
        return Table(
            self.spark, f"{self.path}_compacted/rows/{compaction['base']}", self.schema
        )


@dataclass(frozen=True)
class DailyAppendOnlyTable(Table):
    """Named loads partitioned by the UTC date of ``dated_by``, so reads list only the partitions they need."""

    dated_by: str = "event_time"

    def append(self, df: DataFrame, load: str) -> None:
        """Append ``df``, skipping partitions that already contain ``load`` so an interrupted call is safe to retry."""
        staging_path = self.path_aside("incoming")
        for day in _write_by_day(
            self._conformed(df), staging_path, self.dated_by, [self.dated_by]
        ):
            if load not in self._loads_on(day):
                files.rename(
                    self.spark,
                    f"{staging_path}/{_DAY_FOLDER}{day}",
                    f"{self.path}/{self._folder(day, load)}",
                )

    def read_before(self, load: str, days: Sequence[str]) -> DataFrame:
        """Read the loads whose names sort before ``load`` from the given date partitions."""
        return self._read_folders(
            [
                self._folder(d, name)
                for d in days
                for name in self._loads_on(d)
                if name < load
            ]
        )

    def _loads_on(self, day: str) -> list[str]:
        return files.list_names(
            self.spark, f"{self.path}/{_DAY_FOLDER}{day}", after=_LOAD_FOLDER
        )

    def _folder(self, day: str, load: str) -> str:
        return f"{_DAY_FOLDER}{day}/{_LOAD_FOLDER}{load}"


@dataclass(frozen=True)
class VersionedTable(Table):
    """A table that is overwritten by committing a new version.

    Each write gets a directory under ``rows``. The latest entry in ``versions`` lists the active directories.
    """

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._versions.last_path() is not None

    def read(self) -> DataFrame:
        """Read the current version, which stays readable after an overwrite. Raise if the table does not exist."""
        version = self._versions.last()
        if not version:
            raise FileNotFoundError(f"{self.path} has not been written yet.")
        is_single_write = all(
            folder.startswith(version["base"]) for folder in version["folders"]
        )
        return self._read_folders(
            [version["base"]] if is_single_write else version["folders"], self._rows
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        write_dir = _WRITE_FOLDER + _generate_unique_name()
        self._versions.add(
            base=write_dir, folders=self._write(self._conformed(df), write_dir)
        )

    def last_replacement(self) -> str | None:
        """Return an identifier that changes on every full overwrite."""
        return self._versions.last().get("base")

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        return [
            f"{self._rows}/{folder}"
            for folder in self._versions.last().get("folders", [])
        ]

    def superseded(self) -> list[str]:
        """List unreferenced write directories older than the current version, which are eligible for cleanup."""
        version = self._versions.last()
        active = {
            folder.partition("/")[0]
            for folder in [version.get("base", ""), *version.get("folders", [])]
        }
        latest_mtime = (
            max(files.get_mtime(self.spark, f"{self._rows}/{name}") for name in active)
            if version
            else 0
        )
        inactive = (
            f"{self._rows}/{name}"
            for name in files.list_names(self.spark, self._rows)
            if name not in active
        )
        return [
            path
            for path in inactive
            if files.get_mtime(self.spark, path) <= latest_mtime
        ]

    def as_sql(self) -> str:
        """Return a subquery that resolves the current version before listing data files and uses it to prune them."""
        columns = (
            f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
            for field in self.schema
        )
        return f"""(
            WITH version AS (
                SELECT from_json(max_by(value, _metadata.file_name), 'folders ARRAY<STRING>').folders AS folders
                FROM {_table_reference_sql(self.spark, "text", self._versions.folder)})
            SELECT {", ".join(columns)} FROM {_table_reference_sql(self.spark, "parquet", self._rows)}
            WHERE array_contains((SELECT folders FROM version), {self._folder_of_row()}))"""

    @property
    def _versions(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.path}/versions")

    @property
    def _rows(self) -> str:
        return f"{self.path}/rows"

    def _write(self, df: DataFrame, write_dir: str) -> list[str]:
        df.write.parquet(f"{self._rows}/{write_dir}")
        return [write_dir]

    def _folder_of_row(self) -> str:
        return f"concat('{_WRITE_FOLDER}', write)"


@dataclass(frozen=True)
class DailyTable(VersionedTable):
    """A versioned table partitioned by ``event_date``, the UTC date of the column ``dated_by``, which must not be null.

    Each file is sorted by ``cluster_by`` to enable data skipping for filters on those columns.
    """

    dated_by: str = "event_time"
    cluster_by: tuple[str, ...] = ()

    def days(self) -> list[str]:
        """Return the table's partition dates as sorted ISO strings."""
        return sorted(_index_folders_by_day(self._versions.last().get("folders", [])))

    def read_days(self, days: Sequence[str]) -> DataFrame:
        """Read the given date partitions without listing files in any others."""
        partitions = _index_folders_by_day(self._versions.last().get("folders", []))
        return self._read_folders(
            [partitions[day] for day in sorted(partitions.keys() & days)], self._rows
        )

    def replace(self, df: DataFrame, range_partitioned: bool = False) -> None:
        """Overwrite the table with ``df``, skipping the shuffle if it is already ``range_partitioned`` by time."""
        write_dir = _WRITE_FOLDER + _generate_unique_name()
        self._versions.add(
            base=write_dir,
            folders=self._write(self._conformed(df), write_dir, range_partitioned),
        )

    def replace_days(self, df: DataFrame) -> None:
        """Atomically overwrite the date partitions present in ``df``, leaving all others untouched."""
        write_dir = _WRITE_FOLDER + _generate_unique_name()
        new_folders = self._write(self._conformed(df), write_dir)
        version = self._versions.last()
        partitions = _index_folders_by_day([*version.get("folders", []), *new_folders])
        self._versions.add(
            base=version.get("base", write_dir), folders=list(partitions.values())
        )

    def _write(
        self, df: DataFrame, write_dir: str, range_partitioned: bool = False
    ) -> list[str]:
        path = f"{self._rows}/{write_dir}"
        days = _write_by_day(
            df, path, self.dated_by, self.cluster_by, range_partitioned
        )
        if not days:
            # SQL views infer their schema from a file, but a partitioned write of an empty DataFrame produces none.
            empty_dataframe(self.spark, self.schema).drop("event_date").write.parquet(
                f"{path}/{_DAY_FOLDER}{_NO_DAY}"
            )
        return [f"{write_dir}/{_DAY_FOLDER}{day}" for day in days]

    def _folder_of_row(self) -> str:
        return f"concat('{_WRITE_FOLDER}', write, '/{_DAY_FOLDER}', string(event_date))"


def _index_folders_by_day(folders: Iterable[str]) -> dict[str, str]:
    return {folder.rpartition(_DAY_FOLDER)[2]: folder for folder in folders}
