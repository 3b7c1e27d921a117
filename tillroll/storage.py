"""Versioned Parquet tables with all-or-nothing publishing.

Plain Parquet has no transactions, and a failed ``mode("overwrite")`` leaves
a table destroyed.  Every table therefore lives in a folder of immutable
generations::

    <root>/<table>/snap-000003/          full contents, written once
    <root>/<table>/add-000003-<key>/     rows appended on top of snap 3

A generation counts only once its ``_COMMITTED`` marker exists, and the
marker is written after Spark's job commit.  Readers see the newest
committed snapshot plus the committed appends made on top of it, so they see
either the old or the new contents, never a mix.  Append keys make appends
idempotent: a replayed key is skipped.  Failed generations are never marked
and simply ignored.  Every job that
reads a table in order to write it holds the table's ``lock``, so no append
falls between another run's read and its publish.

A large part of a snapshot can be partitioned and changed in place: Spark then
overwrites the partitions that a change writes and leaves all others alone
(``replace_partitions``).  A change that takes several steps is listed while it runs
(``begin``, ``begun``, ``end``), so the next writer finds one that was broken off.
"""

from __future__ import annotations

import contextlib
import re
import threading
import time
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"
_SNAP = re.compile(r"^snap-(\d{6})$")
_ADD = re.compile(r"^add-(\d{6})-(.+)$")
_LOCK = re.compile(r"^_LOCK-(\d{6})$")
_CHANGE = "_CHANGE-"
# Seconds after which a lock that its holder no longer renews has no effect,
# and seconds that a writer waits for another one.
LEASE = 600
WRITER_WAIT = 1800
#: Packs tables closer than Spark's default, as changed partitions are written twice.
COMPRESSION = "zstd"


class Warehouse:
    """A root folder of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())

    def _touch(self, path: str) -> None:
        fs, p = self._fs(path)
        fs.create(p, True).close()

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- generations -----------------------------------------------------------
    def _committed(self, name: str, child: str) -> bool:
        return self._exists(f"{self.table_path(name)}/{child}/{MARKER}")

    def snapshot_number(self, name: str) -> int:
        best = 0
        for child in self._children(self.table_path(name)):
            m = _SNAP.match(child)
            if m and self._committed(name, child):
                best = max(best, int(m.group(1)))
        return best

    def _live_dirs(self, name: str) -> list[str]:
        snap = self.snapshot_number(name)
        base = self.table_path(name)
        dirs = []
        if snap:
            dirs.append(f"{base}/snap-{snap:06d}")
        for child in self._children(base):
            m = _ADD.match(child)
            if m and int(m.group(1)) == snap and self._committed(name, child):
                dirs.append(f"{base}/{child}")
        return dirs

    def exists(self, name: str) -> bool:
        return bool(self._live_dirs(name))

    def has_append(self, name: str, key: str) -> bool:
        """Whether an append with this key was ever committed."""
        for child in self._children(self.table_path(name)):
            m = _ADD.match(child)
            if m and m.group(2).split(".try")[0] == key and self._committed(name, child):
                return True
        return False

    # -- writes ----------------------------------------------------------------
    def _write(self, df: DataFrame, path: str, partition_by: list[str] | None, options: dict[str, str] | None = None) -> None:
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION).options(**(options or {}))
        if partition_by and set(partition_by) <= set(df.columns):
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def publish(self, name: str, parts: DataFrame | dict[str, DataFrame],
                partition_by: list[str] | None = None) -> str:
        """Replace the table's contents; visible only once fully written.

        ``parts`` may hold several named frames (for instance rows and the
        ledger of applied requests); they become visible together.  Parts
        that have all columns of ``partition_by`` are partitioned by them.
        """
        number = max(self.snapshot_number(name), self._highest_number(name)) + 1
        path = f"{self.table_path(name)}/snap-{number:06d}"
        if isinstance(parts, DataFrame):
            self._write(parts, path, partition_by)
        else:
            for part, df in parts.items():
                self._write(df, f"{path}/{part}", partition_by)
        self._touch(f"{path}/{MARKER}")
        return path

    def _highest_number(self, name: str) -> int:
        best = 0
        for child in self._children(self.table_path(name)):
            m = _SNAP.match(child)
            if m:
                best = max(best, int(m.group(1)))
        return best

    def append(self, name: str, parts: DataFrame | dict[str, DataFrame], key: str,
               partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> bool:
        """Append rows under an idempotency key; False if the key was done.

        With named parts (for instance rows and the ledger of applied
        requests) the parts become visible together.  ``options`` go to the
        Parquet writer.
        """
        if self.has_append(name, key):
            return False
        snap = self.snapshot_number(name)
        base = self.table_path(name)
        attempt = 0
        child = f"add-{snap:06d}-{key}"
        # a leftover uncommitted folder of a failed attempt is left in place
        while self._exists(f"{base}/{child}"):
            attempt += 1
            child = f"add-{snap:06d}-{key}.try{attempt}"
        path = f"{base}/{child}"
        if isinstance(parts, DataFrame):
            self._write(parts, path, partition_by, options)
        else:
            for part, df in parts.items():
                self._write(df, f"{path}/{part}", partition_by, options)
        self._touch(f"{path}/{MARKER}")
        return True

    # -- reads -----------------------------------------------------------------
    def read(self, name: str, part: str | None = None,
             columns: list[str] | None = None) -> DataFrame | None:
        """Current contents (of one named part), or None if never written."""
        dirs = self._live_dirs(name)
        paths = [f"{d}/{part}" if part else d for d in dirs]
        paths = [p for p in paths if self._exists(p)]
        if not paths:
            return None
        # generations without partition folders are read by one scan, however
        # many appends there are (Spark lists them in parallel and merges their
        # schemas); a partitioned generation needs its own base path
        flat = [p for p in paths if not any("=" in c for c in self._children(p))]
        frames = [self.spark.read.parquet(p) for p in paths if p not in flat]
        if flat:
            reader = self.spark.read.option("mergeSchema", "true") if len(flat) > 1 else self.spark.read
            frames.insert(0, reader.parquet(*flat))
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f, allowMissingColumns=True)
        if columns:
            df = df.select(*columns)
        return df

    def read_append(self, name: str, key: str, part: str | None = None) -> DataFrame | None:
        """The rows of the committed append with this key (any generation)."""
        base = self.table_path(name)
        for child in self._children(base):
            m = _ADD.match(child)
            if m and m.group(2).split(".try")[0] == key and self._committed(name, child):
                path = f"{base}/{child}" + (f"/{part}" if part else "")
                return self.spark.read.parquet(path) if self._exists(path) else None
        return None

    # -- partitions changed in place -----------------------------------------------
    def part_path(self, name: str, part: str) -> str:
        """Folder of a part in the newest snapshot."""
        return f"{self.table_path(name)}/snap-{self.snapshot_number(name):06d}/{part}"

    def replace_partitions(self, name: str, part: str, df: DataFrame, partition_by: list[str]) -> None:
        """Overwrite the partitions that ``df`` has rows for; all others keep their files."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy(*partition_by).parquet(self.part_path(name, part)))

    def begin(self, name: str, key: str) -> None:
        """List a change as running."""
        self._touch(f"{self.table_path(name)}/{_CHANGE}{key}")

    def end(self, name: str, key: str) -> None:
        """Take a change that this run listed off the list."""
        fs, p = self._fs(f"{self.table_path(name)}/{_CHANGE}{key}")
        fs.delete(p, False)

    def begun(self, name: str) -> list[str]:
        """Changes that run or were broken off."""
        fs, p = self._fs(self.table_path(name))
        names = [str(f.getPath().getName()) for f in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(n.removeprefix(_CHANGE) for n in names if n.startswith(_CHANGE))

    # -- one writer at a time ----------------------------------------------------
    def _newest_lock(self, name: str) -> tuple[int, int]:
        """Number and time of last renewal (ms) of the newest lock file, or (0, 0)."""
        fs, p = self._fs(self.table_path(name))
        files = fs.listStatus(p) if fs.exists(p) else []
        locks = [(int(m.group(1)), f.getModificationTime()) for f in files
                 if (m := _LOCK.match(str(f.getPath().getName())))]
        return max(locks, default=(0, 0))

    @contextlib.contextmanager
    def lock(self, name: str, wait: float = 0) -> Iterator[None]:
        """Hold the table against other writers; wait up to ``wait`` seconds for it.

        The holder renews its lock file while it runs.  A lock not renewed
        for ``LEASE`` seconds belongs to a dead run, and the next writer
        passes it by taking the next number; files of other runs are never
        removed.
        """
        until = time.time() + wait
        while True:
            number, renewed = self._newest_lock(name)
            if not number or renewed < (time.time() - LEASE) * 1000:
                fs, p = self._fs(f"{self.table_path(name)}/_LOCK-{number + 1:06d}")
                with contextlib.suppress(Py4JJavaError):  # another writer took this number first
                    if fs.createNewFile(p):
                        break
            if time.time() >= until:
                raise RuntimeError(f"another run is writing {name}")
            time.sleep(1)
        done = threading.Event()

        def renew() -> None:
            while not done.wait(LEASE / 5):
                fs.create(p, True).close()

        keeper = threading.Thread(target=renew, daemon=True)
        keeper.start()
        try:
            yield
        finally:
            done.set()
            keeper.join()
            fs.delete(p, False)
