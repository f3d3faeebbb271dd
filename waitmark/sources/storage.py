"""Storage that survives executor loss: scratch tables and atomic commits to versioned Parquet tables."""

from __future__ import annotations

import hashlib
import json
import logging
import math
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar
from copy import copy
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import lru_cache
from itertools import pairwise, product
from typing import NamedTuple
from urllib.parse import quote, urlparse

from pyspark.sql import DataFrame, SparkSession

from waitmark.schema import Table

log = logging.getLogger(__name__)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Retention period for files replaced by a commit, so that in-flight reads can finish.
READER_GRACE_CONF = "spark.waitmark.readerGraceSeconds"
DEFAULT_READER_GRACE_SECONDS = 6 * 60 * 60

# Spark checks this directory for a file manifest before falling back to a directory listing.
MANIFEST_DIR = "_spark_metadata"

# Upper bound on the size of one manifest entry.
ENTRY_BYTES = 32 * 1024

# Directory that holds a committed transaction until all its tables have switched to their new versions.
COMMIT_MARKER = "_committed"

# File name given to a single-file table when it is converted to a directory.
FIRST_FILE = "part-first.parquet"

# Number of files moved in parallel during a commit.
FILE_MOVE_THREADS = 16

_current_scratch_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)

# One entry per in-progress scratch table write, used as a per-session reference count.
_shuffle_cleanup_sessions: list[SparkSession] = []
_shuffle_cleanup_lock = threading.Lock()

# Files added to tables by this run's transactions. No other table files are ever deleted.
_own_files: set[str] = set()


class FileStamp(NamedTuple):
    """A file's size in bytes and modification time in epoch milliseconds."""

    size: int
    modified: int


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> Location:
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def absolute(self) -> str:
        return self._path.toString()

    def uri(self) -> str:
        return self._path.toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def data_files(self) -> dict[str, FileStamp]:
        """Recursively list non-hidden files, keyed by relative path. If this path is a file, its key is empty."""
        files = {}
        for entry in self._files.listStatus(self._path) if self.exists() else []:
            if (name := entry.getPath().getName()).startswith(("_", ".")):
                continue
            if entry.isDirectory():
                files |= {
                    f"{name}/{subpath}": stamp
                    for subpath, stamp in (self / name).data_files().items()
                }
            else:
                files[name] = FileStamp(entry.getLen(), entry.getModificationTime())
        return {"": stamp for stamp in files.values()} if self.is_file() else files

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a glob pattern."""
        entries = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in entries
        ]

    def has_child(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._path.suffix(f"/{pattern}")))

    def holds_data(self) -> bool:
        """Return whether this is a file, or a directory containing more than markers and uncommitted writes."""
        return self.is_file() or self.has_child("[^_.]*")

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_file(self, content: bytes) -> None:
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def read(self, max_bytes: int | None = None) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )

    def move_to(self, destination: Location) -> None:
        self._files.mkdirs(destination._path.getParent())
        if destination.exists() or not self._files.rename(
            self._path, destination._path
        ):
            raise OSError(f"Cannot move {self.absolute()} to {destination.absolute()}")

    def mark_as_scratch(self) -> None:
        """Register a path created by this run for deletion when Spark exits."""
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete this path now if it is marked as scratch; otherwise do nothing."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's checkpoint directory."""
    path = f"{_get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    log.log(
        logging.DEBUG if purpose == "scratch" else logging.INFO,
        "Writing %s to %s",
        purpose,
        path,
    )
    return path


def get_derived_path(
    spark: SparkSession, purpose: str, sources: Iterable[str], target: str | None = None
) -> str:
    """Return the cache path for data derived from `sources`, under `target` or else the checkpoint directory.

    The name includes a hash of the source file listings, so later jobs reuse the path until a source table changes.
    """
    tables = [VersionedTable(spark, source) for source in sources]
    versions = [(table.folder.uri(), sorted(table.files().items())) for table in tables]
    return f"{target or _get_checkpoint_dir(spark)}/{purpose}_{hashlib.sha256(repr(versions).encode()).hexdigest()[:16]}"


def build_if_absent(
    spark: SparkSession, folder: str, build: Callable[[str], object]
) -> None:
    """If `folder` is missing, run `build` on a staging directory and rename it into place. The first writer wins."""
    if (output_dir := Location(spark, folder)).exists():
        return
    staging_dir = Location(spark, f"{folder}-draft-{uuid.uuid4().hex}")
    staging_dir.create_folder()
    staging_dir.mark_as_scratch()
    try:
        with scratch_scope():
            build(staging_dir.absolute())
        staging_dir.move_to(output_dir)
    except OSError:
        if not output_dir.exists():
            raise
    finally:
        staging_dir.discard()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="waitmark-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def materialize(df: DataFrame, **write_options) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage and exposing its size.

    Upstream shuffle files are released immediately. The table is kept until the enclosing `scratch_scope`
    exits, or until Spark exits if there is none. `write_options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path, **write_options)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    location = Location(spark, path)
    location.mark_as_scratch()
    if scope := _current_scratch_scope.get():
        scope.tables.append((materialized_df, location))
    return materialized_df


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last concurrent caller exits, unless the session sets it explicitly."""
    with _shuffle_cleanup_lock:
        if (
            is_managed := spark in _shuffle_cleanup_sessions
            or spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
        ):
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
            _shuffle_cleanup_sessions.append(spark)
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if is_managed:
                _shuffle_cleanup_sessions.remove(spark)
                if spark not in _shuffle_cleanup_sessions:
                    spark.conf.unset(SHUFFLE_CLEANUP_CONF)


@dataclass
class ScratchScope:
    """Tracks the scratch tables created within a `scratch_scope` block."""

    outer: ScratchScope | None
    tables: list[tuple[DataFrame, Location]] = field(default_factory=list)

    def keep(self, stored: DataFrame) -> DataFrame:
        """Retain a table from `materialize` beyond this scope, transferring it to the outer scope if there is one."""
        if self.outer:
            self.outer.tables += [entry for entry in self.tables if entry[0] is stored]
        self.tables = [entry for entry in self.tables if entry[0] is not stored]
        return stored

    def free(self, stored: DataFrame) -> None:
        """Delete one of this scope's tables before the scope exits."""
        for df, location in self.tables:
            if df is stored:
                location.discard()


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """On exit, delete the scratch tables that the current thread created within the block."""
    scope = ScratchScope(_current_scratch_scope.get())
    token = _current_scratch_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scratch_scope.reset(token)
        for _, location in scope.tables:
            location.discard()


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a consistent snapshot of a warehouse table with its declared schema.

    Equivalent to `spark.read.parquet`, but also handles two cases where that finds no data: a versioned table read
    from a different path than it was written to, and a single-file table whose conversion to a directory was
    interrupted mid-commit.
    """
    versioned_table = VersionedTable(spark, f"{folder}/{table.name}.parquet")
    if not versioned_table.folder.exists():
        fallback_table = VersionedTable(
            spark, f"{folder}/{COMMIT_MARKER}/old/{table.name}.parquet"
        )
        versioned_table = (
            fallback_table if fallback_table.folder.exists() else versioned_table
        )
    return versioned_table.read(table.schema)


@lru_cache(maxsize=16)
def _open_version(
    spark: SparkSession, path: str, schema: str | None, _version: tuple[int, int]
) -> DataFrame:
    """Memoize reads per version: Spark reuses cached results of a manifest-backed table only for the same read."""
    return spark.read.load(path, "parquet", schema)


class VersionedTable:
    """A Parquet table whose versions are tracked by file manifests.

    A table starts as a plain directory. From its first transaction on, it also holds one numbered manifest per
    version, in the format of Spark's streaming file sink. Every Spark reader, by path or by catalog name, uses the
    latest manifest instead of listing the directory. A single rename therefore switches versions atomically, and
    in-flight reads keep their snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.folder = Location(spark, path)
        self._uri = self.folder.uri()
        self._lists = self.folder / MANIFEST_DIR

    def versions(self) -> dict[int, int]:
        """Map each version to its publish time, oldest first. Empty for a directory written by a streaming sink."""
        manifests = self._lists.data_files()
        if not all(name.endswith(".compact") for name in manifests):
            return {}
        return dict(
            sorted(
                (int(name.removesuffix(".compact")), stamp.modified)
                for name, stamp in manifests.items()
            )
        )

    def files(self, version: int | None = None) -> dict[str, FileStamp]:
        """Return the data files of a version, defaulting to the current one."""
        if version is None and (version := max(self.versions(), default=None)) is None:
            return self.folder.data_files()
        entries = map(
            json.loads, (self._lists / f"{version}.compact").read().splitlines()[1:]
        )
        return {
            entry["name"]: FileStamp(entry["size"], entry["modificationTime"])
            for entry in entries
        }

    def is_divided_by(self, column: str | None) -> bool:
        return any(name.startswith(f"{column}=") for name in self.files())

    def read(
        self, schema: str | None = None, names: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the named files, defaulting to all files of the current version."""
        base_path = self.folder.absolute()
        if names is None:
            if not (latest := max(self.versions().items(), default=None)):
                return self._spark.read.load(base_path, "parquet", schema)
            if self._was_listed_here(latest[0]):
                return _open_version(self._spark, base_path, schema, latest)
            names = self.files()
        return self._spark.read.load(
            [f"{base_path}/{name}" for name in names],
            "parquet",
            schema,
            basePath=base_path,
        )

    def follow_move(self) -> None:
        """Republish the manifest if the table has been moved or copied, since manifests store absolute paths."""
        if (versions := self.versions()) and not self._was_listed_here(max(versions)):
            self.publish(self.files())

    def _was_listed_here(self, version: int) -> bool:
        _, *entries = (
            (self._lists / f"{version}.compact").read(ENTRY_BYTES).splitlines()
        )
        return all(
            entry["path"] == self._uri_of(entry["name"])
            for entry in map(json.loads, entries[:1])
        )

    def _uri_of(self, name: str) -> str:
        return f"{self._uri}/{quote(name, '/=')}"

    def publish(self, files: Mapping[str, FileStamp]) -> None:
        """Publish files already in the table directory as the current version, unless the latest manifest matches."""
        if (
            latest := max(self.versions(), default=-1)
        ) < 0 and self._lists.data_files():
            raise ValueError(
                f"{self._uri} is the output of a stream, and cannot be changed"
            )
        constant_fields = {
            "isDir": False,
            "blockReplication": 1,
            "blockSize": 0,
            "action": "add",
        }
        entries = (
            {
                "name": name,
                "path": self._uri_of(name),
                "size": size,
                "modificationTime": modified,
            }
            | constant_fields
            for name, (size, modified) in sorted(files.items())
        )
        content = "\n".join(["v1", *map(json.dumps, entries)]).encode()
        if latest >= 0 and content == (self._lists / f"{latest}.compact").read():
            return
        staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        name = f"{latest + 1}.compact"
        (staging_dir / name).create_file(content)
        staging_dir.mark_as_scratch()
        # An empty manifest directory would make the table look empty, so move the first manifest in with its directory.
        src, dst = (
            (staging_dir / name, self._lists / name)
            if self._lists.exists()
            else (staging_dir, self._lists)
        )
        src.move_to(dst)
        staging_dir.discard()
        _own_files.add((self._lists / name).absolute())

    def retire(self, grace_seconds: float, archive_dir: Location) -> None:
        """Expire versions replaced at least `grace_seconds` ago. Delete this run's files and archive any others."""
        versions = self.versions()
        cutoff_ms = (time.time() - grace_seconds) * 1000
        for version, next_version in pairwise(versions):
            if versions[next_version] > cutoff_ms:
                return
            expired_files = sorted(
                self.files(version).keys() - self.files(next_version).keys()
            )
            # Always keep the last two manifests: Spark infers from them that each manifest is a full snapshot.
            expired_files += (
                [f"{MANIFEST_DIR}/{version}.compact"]
                if next_version < max(versions)
                else []
            )
            for name in expired_files:
                if (file := self.folder / name).absolute() in _own_files:
                    _own_files.remove(file.absolute())
                    file.mark_as_scratch()
                    file.discard()
                elif file.exists():
                    file.move_to(archive_dir / name)


class Transaction:
    """A context manager for all-or-nothing writes to the Parquet tables in one directory.

    Spark's overwrite mode deletes a table's data before writing the new rows. Here writes are staged instead, and a
    single rename commits them all on exit. The tables then switch to their new versions one at a time, so readers
    always see a complete version of each table, even if the job is killed. The next transaction on the directory
    first rolls an interrupted commit forward. Only one writer per directory is supported at a time.

    Replaced files are cleaned up by a later transaction, after a grace period for in-flight reads. Session catalog
    tables with matching names are refreshed, so views over them reflect the commit immediately.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._spark = spark
        self._root = Location(spark, folder)
        self._drafts = self._root / f"_draft-{uuid.uuid4().hex}"
        self._committed = self._root / COMMIT_MARKER
        self._retired = self._root / f"_retired/{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
        self._replacing: dict[str, list[str] | None] = {}

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self._spark, f"{self.folder}/{name}")

    def draft(self, table: str, replacing: Sequence[str] | None = None) -> str:
        """Return a table's staging path. On commit, staged files replace those in `replacing` (default: all)."""
        self._replacing[table] = None if replacing is None else list(replacing)
        # Publish a plain table's first manifest now, so readers can finish listing the directory before files arrive.
        if (
            (current := self.table(table)).folder.exists()
            and not current.folder.is_file()
            and not current.versions()
        ):
            current.publish(current.files())
        return (self._drafts / f"new/{table}").absolute()

    def provide(self, table: str) -> None:
        """Ensure a table is a directory on commit: create it empty if missing, or convert it if it is a single file."""
        if not (table_path := self._root / table).exists() or table_path.is_file():
            Location(self._spark, self.draft(table, replacing=[])).create_folder()

    def drafted_bytes(self, table: str) -> int:
        return sum(
            stamp.size
            for stamp in (self._drafts / f"new/{table}").data_files().values()
        )

    def listed_tables(self) -> list[str]:
        """Return the tables in this directory that have manifests, including quarantine tables."""
        patterns = (
            f"{table_glob}.parquet/{MANIFEST_DIR}"
            for table_glob in ("*", "quarantine/*")
        )
        manifest_dirs = (
            name for pattern in patterns for name in self._root.matches(pattern)
        )
        return [
            table
            for name in manifest_dirs
            if self.table(table := name.rpartition("/")[0]).versions()
        ]

    def make_plain(self, table: str) -> None:
        """Convert a table to plain Parquet by removing its old versions and manifests. Requires no active readers."""
        self.table(table).retire(-math.inf, self._retired / table)
        (self._root / f"{table}/{MANIFEST_DIR}").move_to(
            self._retired / f"{table}/last_lists"
        )

    def __enter__(self) -> Transaction:
        for table in self.listed_tables():
            self.table(table).follow_move()
        if self._committed.exists():
            self._switch_tables()
            self._committed.move_to(self._retired / "commit")
        self._drafts.create_folder()
        self._drafts.mark_as_scratch()
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None and self._replacing:
                self.commit()
        finally:
            self._drafts.discard()

    def commit(self) -> None:
        root, plan = self._root.absolute(), {}
        for table, replaced in self._replacing.items():
            staged_files = (self._drafts / f"new/{table}").data_files()
            _own_files.update(f"{root}/{table}/{name}" for name in staged_files)
            plan[table] = {"arriving": staged_files, "replaced": replaced}
        (self._drafts / "plan.json").create_file(json.dumps(plan).encode())
        self._drafts.move_to(self._committed)
        self._switch_tables()
        self._committed.move_to(self._drafts)
        grace_seconds = float(
            self._spark.conf.get(READER_GRACE_CONF, str(DEFAULT_READER_GRACE_SECONDS))
        )
        for table in plan:
            self.table(table).retire(grace_seconds, self._retired / table)

    def _switch_tables(self) -> None:
        """Apply the committed plan in table name order, which puts dimensions before facts."""
        plan = json.loads((self._committed / "plan.json").read())
        for table, file_changes in sorted(plan.items()):
            self._switch(table, **file_changes)
        self._refresh_catalog(plan)

    def _switch(
        self, table: str, arriving: dict[str, FileStamp], replaced: list[str] | None
    ) -> None:
        """Switch a table to its new version. Every step is idempotent, so this can be retried after any failure."""
        live = self.table(table)
        staged = self._committed / f"new/{table}"
        temp_dir = self._committed / f"old/{table}"
        # A file cannot become a directory atomically. Between these two moves, only `read_table` can find the table.
        if live.folder.is_file():
            live.folder.move_to(temp_dir / FIRST_FILE)
        if temp_dir.exists():
            temp_dir.move_to(live.folder)
        if not live.folder.exists():
            staged.move_to(live.folder)
        if not staged.exists():
            return

        def move_staged_file(name: str) -> None:
            if (staged / name).exists():
                (staged / name).move_to(live.folder / name)

        live.publish(current_files := live.files())
        with ThreadPoolExecutor(FILE_MOVE_THREADS) as pool:
            list(pool.map(move_staged_file, arriving))
        removed_files = (
            current_files
            if replaced is None
            else {name or FIRST_FILE for name in replaced}
        )
        live.publish(
            {
                name: stamp
                for name, stamp in current_files.items()
                if name not in removed_files
            }
            | arriving
        )

    def _refresh_catalog(self, tables: Iterable[str]) -> None:
        """Refresh the session's cached file listings and the catalog's partition metadata for the given tables."""
        spark = self._spark
        root_path = urlparse(self._root.absolute()).path
        names = [
            name
            for table in tables
            if (name := table.removesuffix(".parquet")).isidentifier()
        ]
        for (namespace,), name in product(
            spark.sql("SHOW NAMESPACES").collect(), names
        ):
            if not spark.catalog.tableExists(table := f"{namespace}.{name}"):
                continue
            spark.catalog.refreshTable(table)
            if self._root.has_child(f"{name}.parquet/*=*"):
                details = {
                    key: value
                    for key, value, _ in spark.sql(
                        f"DESCRIBE EXTENDED {table}"
                    ).collect()
                }
                is_under_root = urlparse(details.get("Location", "")).path.startswith(
                    f"{root_path}/"
                )
                if is_under_root and "# Partition Information" in details:
                    spark.catalog.recoverPartitions(table)
