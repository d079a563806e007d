"""The landing store: what arrived in the landing folders, as three tables.

* ``sidecars``  one row per schema sidecar: meta_path, root, source, table_name, file_name, content
* ``files``     one row per data file: file_id, root, source, table_name, file_name, received_at,
                removed_at (NULL while the file is still there)
* ``lines``     one row per physical line of a data file: line_id, file_id, line_no, line (without its
                '\\n'; a file with no lines is empty)

A folder is ``root/source/table_name``. Its state at an instant T is the data files received at or before
T and not yet removed at T. Keeping raw lines as a table, rather than re-listing folders, gives every line
a stable id, lets any past folder state be re-read, and lets Parquet prune by file id.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Only files whose name ends with exactly this suffix are data; '.CSV', '.csv.tmp', '.txt' are ignored.
DATA_FILE_SUFFIX = ".csv"
# Sidecar files carry this suffix.
SIDECAR_SUFFIX = ".meta"
# The last segment of an input root that spans every source of the root, and its report label.
ALL_SOURCES = "*"
ALL_LABEL = "all"

# A list of files is summed up in so many ranges of file ids, which Parquet can check against its row groups.
FILE_RANGES = 64
# The bits of a live file's id that tell it from the others of its folder; the rest stand for the folder.
NAME_BITS = 48


# What a pattern puts for any characters, for one, and for one of those listed, all within one folder name.
PATTERN_PART = re.compile(r"\*|\?|\[[^\]]+\]")


def name_pattern(text: str) -> str:
    """The regular expression, for Python and Spark, of the whole folder names that match ``text``."""
    parts, at = [], 0
    for mark in PATTERN_PART.finditer(text):
        listed = "[" + re.escape(mark[0][1:-1]).replace(r"\-", "-") + "]"
        parts += [re.escape(text[at : mark.start()]), {"*": "[^/]*", "?": "[^/]"}.get(mark[0], listed)]
        at = mark.end()
    return "".join(parts) + re.escape(text[at:])


@dataclass(frozen=True)
class InputRoot:
    """``root/source`` names one source, ``root/*`` spans all sources of ``root``; both parts may be patterns.

    In a pattern ``*`` stands for any characters, ``?`` for one and ``[ab]`` for one of those listed.
    """

    root: str
    source: str | None

    @classmethod
    def parse(cls, text: str) -> "InputRoot":
        text = text.rstrip("/")
        if "/" not in text:
            raise ValueError(f"an input root is 'root/source' or 'root/*', got {text!r}")
        root, source = text.rsplit("/", 1)
        return cls(root, None if source == ALL_SOURCES else source)

    @property
    def label(self) -> str:
        """The name of the run's report folder: the last part as given, or 'all' for every source."""
        return ALL_LABEL if self.source is None else self.source

    def contains(self, root: Column, source: Column) -> Column:
        cond = name_is(root, self.root)
        return cond if self.source is None else cond & name_is(source, self.source)

    def holds(self, root: str, source: str) -> bool:
        return matches(root, self.root) and (self.source is None or matches(source, self.source))


def is_pattern(text: str) -> bool:
    return PATTERN_PART.search(text) is not None


def matches(name: str, wanted: str) -> bool:
    return re.fullmatch(name_pattern(wanted), name) is not None if is_pattern(wanted) else name == wanted


def whole_name(wanted: str) -> str:
    """``name_pattern`` for Spark, which looks for a pattern anywhere in a text."""
    return rf"\A{name_pattern(wanted)}\z"


def name_is(name: Column, wanted: str) -> Column:
    return name.rlike(whole_name(wanted)) if is_pattern(wanted) else name == F.lit(wanted)


def as_instant(value: str | dt.datetime | None) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


@dataclass
class Landing:
    sidecars: DataFrame
    files: DataFrame
    lines: DataFrame
    opener: Callable[[InputRoot | None], "Landing"] | None = field(default=None, repr=False, compare=False)

    def reopened(self, input_root: InputRoot | None = None) -> "Landing":
        """The same store as it is now, or at least its part under ``input_root``.

        Spark lists the files behind a table once, when it is opened.
        """
        return self.opener(input_root) if self.opener else self

    def catalog(self, input_root: InputRoot | None = None):
        """The columns of the sidecars under ``input_root`` (all when None), read now and collected."""
        from landfall.sources.catalog import SidecarCatalog

        used = self.sidecars
        if input_root is not None:
            used = used.filter(input_root.contains(F.col("root"), F.col("source")))
        return SidecarCatalog.collect(used)

    @classmethod
    def from_store(cls, spark: SparkSession, path: str) -> "Landing":
        """Open a landing store kept as Parquet tables ``meta_files``, ``data_files``, ``data_lines``."""
        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")

        return cls(
            sidecars=read("meta_files").select("meta_path", "root", "source", "table_name", "file_name", "content"),
            files=read("data_files").select(
                "file_id", "root", "source", "table_name", "file_name", "received_at", "removed_at"
            ),
            lines=read("data_lines").select("line_id", "file_id", "line_no", "line"),
            opener=lambda input_root: cls.from_store(spark, path),
        )

    @classmethod
    def from_folders(cls, spark: SparkSession, base: str, input_root: InputRoot | None = None) -> "Landing":
        """Open a live folder tree ``base/<root>/<source>/<table>/`` holding sidecars (``*.meta``) and data files.

        Only the part under ``input_root`` is listed if one is given. Names starting with ``.`` or ``_`` and files
        in deeper folders are passed over. Paths in the tables are relative to ``base``; a file's arrival time is
        its modification time. Lines carry no line number, which a text scan does not know, and get their
        ``line_id`` when they are read.
        """
        base = base.rstrip("/")
        part = "*/*" if input_root is None else f"{input_root.root}/{input_root.source or ALL_SOURCES}"
        jvm = spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/{part}/*/*")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        prefix = str(fs.makeQualified(jvm.org.apache.hadoop.fs.Path(base))) + "/"
        listed = []
        for status in fs.globStatus(pattern) or []:
            rel = str(status.getPath())[len(prefix):]
            root, source, table, name = rel.rsplit("/", 3)
            if name.endswith(SIDECAR_SUFFIX) or name.startswith((".", "_")) or not status.isFile():
                continue
            when = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc).replace(tzinfo=None)
            listed.append((rel, root, source, table, name, when, None))
        files = spark.createDataFrame(
            listed,
            "path string, root string, source string, table_name string, file_name string, "
            "received_at timestamp_ntz, removed_at timestamp_ntz",
        ).select(path_id(F.col("path")).alias("file_id"), "root", "source", "table_name", "file_name",
                 "received_at", "removed_at")
        # File paths in _metadata are percent-encoded; '+' is protected so that it does not become a space.
        decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        relative = decoded.substr(len(prefix) + 1, 1 << 30)
        reader = spark.read.option("recursiveFileLookup", True)
        meta = reader.text(f"{base}/{part}/*/*{SIDECAR_SUFFIX}", wholetext=True).select(
            relative.alias("meta_path"), F.col("value").alias("content")
        )
        parts = ("root", "source", "table_name", "file_name")
        path_parts = [F.regexp_extract("meta_path", "^(.*)/([^/]*)/([^/]*)/([^/]*)$", i).alias(p) for i, p in enumerate(parts, 1)]
        sidecars = meta.select("meta_path", *path_parts, "content")
        lines = reader.option("lineSep", "\n").text(f"{base}/{part}/*/*").select(
            path_id(relative).alias("file_id"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line")
        )
        return cls(sidecars, files, lines, opener=lambda root: cls.from_folders(spark, base, root))

    def files_at(self, instant: str | dt.datetime | None = None) -> DataFrame:
        """Data files present at ``instant`` (all files never removed when it is None)."""
        t = as_instant(instant)
        if t is None:
            return self.files.filter(F.col("removed_at").isNull())
        ts = F.lit(t).cast("timestamp_ntz")
        return self.files.filter(
            (F.col("received_at") <= ts) & (F.col("removed_at").isNull() | (F.col("removed_at") > ts))
        )

    def data_files_at(self, instant=None) -> DataFrame:
        """Files present at ``instant`` that a load reads: names ending exactly in '.csv'."""
        return self.files_at(instant).filter(is_data_file(F.col("file_name")))


def path_id(path: Column) -> Column:
    """A file id from a relative path. The ids of one folder's files lie close together, so ranges tell folders apart."""
    folder = F.regexp_replace(path, "/[^/]*$", "")
    return F.shiftleft(F.xxhash64(folder), NAME_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64(path), 64 - NAME_BITS))


def is_data_file(file_name: Column) -> Column:
    return file_name.endswith(DATA_FILE_SUFFIX)


def file_ranges(files: DataFrame, by: str = "table_name") -> dict[str, list[tuple[int, int]]]:
    """For each value of ``by``, at most ``FILE_RANGES`` ranges that hold all its file ids.

    Ranges that follow each other without a gap as wide as a part are one, since every line is held against them.

    However many files there are, this is a short summary; where ids lie far apart, the gaps stay out. The span of all
    ids is read first and cut evenly, so that no table has to be joined with its own bounds.
    """
    ids = files.select(F.col(by).alias("key"), "file_id")
    low, high = ids.agg(F.min("file_id"), F.max("file_id")).first()
    if low is None:
        return {}
    offset = F.col("file_id").cast("double") - float(low)
    width = (float(high) - float(low) + 1) / FILE_RANGES
    part = F.floor(offset / width)
    ranges = ids.groupBy("key", part.alias("part")).agg(F.min("file_id").alias("first"), F.max("file_id").alias("last"))
    found: dict[str, list[tuple[int, int]]] = {}
    for r in sorted(ranges.collect(), key=lambda r: r["first"]):
        parts = found.setdefault(r.key, [])
        if parts and r["first"] - parts[-1][1] <= width:
            parts[-1] = (parts[-1][0], r["last"])
        else:
            parts.append((r["first"], r["last"]))
    return found


def lines_of(landing: Landing, files: DataFrame, file_columns: list[str] | None = None,
             ranges: list[tuple[int, int]] | None = None) -> DataFrame:
    """The raw lines of the given files, optionally carrying file columns (source, file_name, ...).

    Ranges of file ids are pushed into the scan of the lines, so that row groups without any of the files are
    skipped, and a join with ``files`` keeps exactly theirs. Pass ``ranges`` where they are known already.
    """
    if ranges is None:
        ranges = [r for parts in file_ranges(files).values() for r in parts]
    inside = F.lit(False)
    for first, last in ranges:
        inside = inside | F.col("file_id").between(first, last)
    file_columns = [c for c in (file_columns or []) if c != "file_id"]
    side = files.select("file_id", *file_columns)
    lines = landing.lines.filter(inside)
    if "line_id" not in lines.columns:  # added behind the filter, which could not reach the scan through it
        lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    return lines.join(side, "file_id", "inner" if file_columns else "left_semi")
