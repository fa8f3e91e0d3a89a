"""Current-state tables on plain Parquet that survive failed writes and reruns.

An upsert reads a table and rewrites it.  Overwriting a plain folder that the plan
is reading destroys it, so every rewrite goes to a new version folder
(``_v0000000001-<random>``, ...) and only becomes current when a small commit marker
(``_commits/0000000001.json``) is created after all data files are written.  A
failed write leaves the previous version current.  Each commit records the ids of
the batches applied so far, so a replayed batch is recognised and skipped.

A version is made of one or more parts (version folders).  ``commit`` replaces the
table with one new part; ``append`` adds a part holding only a batch's rows, for
tables whose readers merge parts (newest row per key), so a batch costs what the
batch holds rather than a rewrite of the whole table; ``commit`` of the merged rows
later compacts the parts back into one.  Small table-level facts (such as a load's
high-water mark) can ride along in the commit record (``extra``).  Old versions are
never deleted here; retention is left to the table's owner.  On clusters with a transactional table
format the same jobs can target it instead.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = re.compile(r"^(\d{10})\.json$")


def move_new(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder in one step; an existing target is an error and stays as it is."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files, path = jvm.org.apache.hadoop.fs, jvm.org.apache.hadoop.fs.Path(target)
    options = spark.sparkContext._gateway.new_array(files.Options.Rename, 0)
    files.FileContext.getFileContext(path.toUri(), conf).rename(files.Path(source), path, options)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.path).getFileSystem(conf)
        self._known: dict | None = None

    def _versions(self) -> list[int]:
        commits = self._Path(f"{self.path}/_commits")
        if not self._fs.exists(commits):
            return []
        found = []
        for status in self._fs.listStatus(commits):
            m = _MARKER.match(status.getPath().getName())
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def children(self, folder: str) -> set[str]:
        """Names of the entries directly inside ``folder`` (relative to the table path)."""
        path = self._Path(f"{self.path}/{folder}")
        if not self._fs.exists(path):
            return set()
        return {st.getPath().getName() for st in self._fs.listStatus(path)}

    def version(self) -> int | None:
        v = self._versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.version() is not None

    def info(self) -> dict:
        """The current commit record: version, applied batch ids and parts."""
        known = self._known
        if known is not None and not self._fs.exists(
                self._Path(f"{self.path}/_commits/{known['version'] + 1:010d}.json")):
            # Nothing was committed after the last record this object read or wrote.
            return json.loads(json.dumps(known))
        v = self.version()
        if v is None:
            return {"version": None, "batches": [], "parts": [], "extra": {}}
        stream = self._fs.open(self._Path(f"{self.path}/_commits/{v:010d}.json"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = reader.readLine()
        finally:
            stream.close()
        info = json.loads(text)
        info.setdefault("extra", {})
        self._known = info
        return json.loads(json.dumps(info))

    def parts(self) -> list[str]:
        """Folder paths of the parts that make up the current version."""
        return [f"{self.path}/{p}" for p in self.info()["parts"]]

    def read(self, schema=None) -> DataFrame:
        """All rows of the current version (every part; parts are not merged here)."""
        paths = self.parts()
        if not paths:
            raise FileNotFoundError(f"table {self.path} has no committed version")
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        # Each part is its own partitioned folder, so parts are read one by one and unioned.
        frames = [reader.load(p) for p in paths]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame, allowMissingColumns=True)
        return out

    def read_ordered(self, column: str = "_part", schema=None) -> DataFrame:
        """All rows of the current version with ``column`` holding each row's part number
        in commit order (0 = oldest), for readers that let later parts win ties."""
        from pyspark.sql import functions as F
        paths = self.parts()
        if not paths:
            raise FileNotFoundError(f"table {self.path} has no committed version")
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        frames = [reader.load(p).withColumn(column, F.lit(i)) for i, p in enumerate(paths)]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame, allowMissingColumns=True)
        return out

    def note(self, **facts) -> None:
        """Commit table-level facts without rows."""
        info = self.info()
        self._mark((info["version"] or 0) + 1, info["batches"], info["parts"], {**info["extra"], **facts})

    def _mark(self, version: int, batches: list, parts: list, extra: dict) -> None:
        # A crash while writing leaves only a file under another name.
        unfinished = f"{self.path}/_commits/_{version:010d}-{uuid.uuid4().hex}"
        marker = self._fs.create(self._Path(unfinished), False)
        try:
            record = {"version": version, "batches": batches, "parts": parts, "extra": extra}
            marker.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            marker.close()
        move_new(self.spark, unfinished, f"{self.path}/_commits/{version:010d}.json")
        self._known = record

    def append(self, df: DataFrame, batch=None, partition_by=(), extra: dict | None = None, batches=()) -> int:
        """Add ``df`` as a new part of the next version (earlier parts stay); returns the version."""
        return self.commit(df, batch=batch, partition_by=partition_by, keep_parts=True, extra=extra, batches=batches)

    def commit(self, df: DataFrame, batch=None, partition_by=(), keep_parts: bool = False,
               extra: dict | None = None, batches=()) -> int:
        """Write ``df`` as the next version and make it current; returns the version.

        Data goes to a uniquely named folder first; only then is the commit marker
        created.  A write that fails leaves an unreferenced folder and the previous
        version current, and commit numbers never skip."""
        info = self.info()
        version = (info["version"] or 0) + 1
        folder = f"_v{version:010d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.format(self.fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.fmt == "parquet":
            writer = writer.option("compression", "snappy")
        writer.save(f"{self.path}/{folder}")
        batches = [*info["batches"], *([batch] if batch is not None else []), *batches]
        parts = (list(info["parts"]) if keep_parts else []) + [folder]
        self._mark(version, batches, parts, {**info["extra"], **(extra or {})})
        return version

    def applied(self, batch) -> bool:
        return batch in self.info()["batches"]
