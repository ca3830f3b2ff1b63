"""Readers for landed files in folders (not yet in a table).

* `read_lines` - text lines in a given charset, or UTF-8/GBK chosen per line
  from the raw bytes (`read.text` keeps a line's bytes as they are).
* `read_landing` - several roots for one year, month, day or hour, including
  subfolders, exposing each line's folder date, category and provider. The
  period becomes path globs, so only its folders are listed and read.
* `folder_volumes` - how much landed each day, from file lengths alone.
* `read_table` - a catalog table, or a database table over JDBC split on a
  numeric column so the extract runs in parallel.
* `load_csv` - a delimited file with an explicit schema and literal partition
  values.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytrace.sources.charset import decode_auto, ensure_charsets, guessed_charset


def read_lines(spark: SparkSession, paths: str | Sequence[str], charset: str | None = None, recursive: bool = False) -> DataFrame:
    """(path, line, charset) for every line of the files."""
    ensure_charsets(spark)
    r = spark.read.option("recursiveFileLookup", str(recursive).lower())
    df = r.text(paths if isinstance(paths, str) else list(paths))
    raw = F.col("value").cast("binary")
    text = F.decode(raw, charset) if charset else decode_auto(raw)
    cs = F.lit(charset.upper()) if charset else guessed_charset(raw)
    return df.select(F.col("_metadata.file_path").alias("path"), text.alias("line"), cs.alias("charset"))


def period_globs(root: str, period: str) -> tuple[list[str], str | None]:
    """Folder globs of a landing root (`.../yyyy/MM/dd`) for a period `yyyy`, `yyyy-MM`,
    `yyyy-MM-dd` or `yyyy-MM-dd HH`, and the file-name filter an hour adds (`*_HH.*`)."""
    root = root.rstrip("/")
    if len(period) == 4:
        return [f"{root}/{period}/*/*"], None
    if len(period) == 7:
        y, m = period.split("-")
        return [f"{root}/{y}/{m}/*"], None
    d = _dt.date.fromisoformat(period[:10])
    hour = f"*_{int(period[11:13]):02d}.*" if len(period) > 10 else None
    return [f"{root}/{d:%Y/%m/%d}"], hour


def _existing(spark: SparkSession, globs: Sequence[str]) -> list[str]:
    """The globs that match at least one path (a period may have folders missing)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for g in globs:
        p = jvm.org.apache.hadoop.fs.Path(g)
        matches = p.getFileSystem(conf).globStatus(p)
        if matches is not None and len(matches) > 0:
            out.append(g)
    return out


LANDING_SCHEMA = "path string, category string, provider string, landing_date date, line string"


def read_landing(
    spark: SparkSession, roots: Sequence[str], period: str, file_glob: str | None = None, charset: str | None = None
) -> DataFrame:
    """Lines of several landing roots for one period (subfolders included), with the folder's
    landing date, the category (the folder before the city code) and the provider.

    Only the period's folders are listed; folders missing for the period are skipped.
    """
    ensure_charsets(spark)
    globs, hour_filter = [], None
    for r in roots:
        g, hour_filter = period_globs(r, period)
        globs += g
    globs = _existing(spark, globs)
    if not globs:
        return spark.createDataFrame([], LANDING_SCHEMA)
    r = spark.read.option("recursiveFileLookup", "true")
    name_filter = hour_filter or file_glob
    if name_filter:
        r = r.option("pathGlobFilter", name_filter)
    df = r.text(globs)
    path = F.col("_metadata.file_path")
    raw = F.col("value").cast("binary")
    ymd = F.regexp_extract(path, r"/([0-9]{4}/[0-9]{2}/[0-9]{2})(/|$)", 1)
    return df.select(
        path.alias("path"),
        F.regexp_extract(path, r"/([^/]+)/[0-9]{6}/[^/]+/[0-9]{4}/", 1).alias("category"),
        F.regexp_extract(path, r"/[0-9]{6}/([^/]+)/[0-9]{4}/", 1).alias("provider"),
        F.try_to_date(ymd, "yyyy/MM/dd").alias("landing_date"),
        (F.decode(raw, charset) if charset else decode_auto(raw)).alias("line"),
    )


def folder_volumes(spark: SparkSession, roots: Sequence[str], first_day: str, last_day: str) -> DataFrame:
    """Whole MiB of the files that landed under each root on each day: `root, day, mib`.

    A day's folder is `<root>/yyyy/MM/dd`, subfolders included. -1 stands for a folder that
    is missing, 0 for one that is empty or small. Only file names and lengths are read.
    """
    start, end = _dt.date.fromisoformat(first_day), _dt.date.fromisoformat(last_day)
    days = [start + _dt.timedelta(days=k) for k in range((end - start).days + 1)]
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    expected = []
    for root in roots:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/*/*")
        found = {s.getPath().toString()[-10:]: s.getPath().toString() for s in p.getFileSystem(conf).globStatus(p) or () if s.isDirectory()}
        expected += [(root, d, found.get(f"{d:%Y/%m/%d}")) for d in days]
    folders = [folder for _, _, folder in expected if folder]
    grid = spark.createDataFrame(expected, "root string, day date, folder string")
    if not folders:
        return grid.select("root", "day", F.lit(-1).cast("bigint").alias("mib"))
    # Without its content column, this format only lists files.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
    folder = F.regexp_extract("path", r"^(.*?/[0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    sizes = files.groupBy(_plain(folder).alias("at")).agg(F.sum("length").alias("bytes"))
    out = grid.join(sizes, _plain(F.col("folder")) == F.col("at"), "left")
    mib = F.when(F.col("folder").isNull(), -1).otherwise(F.floor(F.coalesce("bytes", F.lit(0)) / 1048576))
    return out.select("root", "day", mib.cast("bigint").alias("mib"))


def _plain(path: Column) -> Column:
    """The path without the slashes that some writings of `file:` have more than others."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def read_table(
    spark: SparkSession,
    source: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """A catalog table (no `url`), or a database table or `(query) alias` over JDBC."""
    if url is None:
        return spark.table(source)
    props = properties or {}
    if partition_column is not None:
        return spark.read.jdbc(url, source, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, source, properties=props)


def load_csv(spark: SparkSession, path: str, schema: str, partition: dict[str, object] | None = None, sep: str = ",", header: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """A delimited file with an explicit schema; `partition` adds literal partition columns."""
    df = spark.read.schema(schema).option("header", str(header).lower()).option("sep", sep).option("encoding", encoding).csv(path)
    for k, v in (partition or {}).items():
        df = df.withColumn(k, F.lit(v))
    return df
