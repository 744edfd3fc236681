"""Save an analysis result as CSV: UTF-8, header, every field quoted.

Values are turned into text by Spark before writing, so nothing of them is
lost: decimals keep their scale, padded text keeps its blanks, timestamps
print as ``YYYY-MM-DD HH:MM:SS`` (with a fraction only when there is one)
and day-time intervals print as JSON of days, hours, minutes and seconds.

The rows are written in parallel, one part file per partition.  When one file
is wanted, the parts are joined in partition order, which is the row order
for a sorted result, behind a single header line.  Where the filesystem can
concatenate files (HDFS), the join moves no bytes: the parts' blocks are
attached to the header file.  Elsewhere the bytes are streamed through the
filesystem client, never held in memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import interval_json, micros_between
from tillroll.session import stored

CSV_OPTIONS = {
    "header": "false",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, formatted for the export."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DayTimeIntervalType):
            c = interval_json(micros_between(_epoch(), _epoch() + c))
        elif isinstance(field.dataType, T.TimestampType):
            c = c.cast("timestamp_ntz").cast("string")
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(cols)


def _header(df: DataFrame) -> str:
    return ",".join('"%s"' % f.name.replace('"', '""') for f in df.schema.fields) + "\n"


def export_csv(spark: SparkSession, df: DataFrame, path: str, *, single_file: bool = True) -> str:
    """Write ``df`` as CSV at ``path``; returns the path written.

    With ``single_file`` the result is one file at ``path``; otherwise
    ``path`` is a folder of part files that each start with the header.
    ``path`` must not exist yet.
    """
    text = as_text(df)
    if not single_file:
        text.write.options(**{**CSV_OPTIONS, "header": "true"}).mode("errorifexists").csv(path)
        return path
    parts_dir = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    text.write.options(**CSV_OPTIONS).mode("errorifexists").csv(parts_dir)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path
    parts_path = hpath(parts_dir)
    fs = parts_path.getFileSystem(conf)
    parts = [hpath(parts_path, name) for name in sorted(
        s.getPath().getName() for s in fs.listStatus(parts_path)
        # Some filesystems refuse to join empty files.
        if s.getPath().getName().startswith("part-") and s.getLen() > 0)]
    header_path = hpath(parts_path, "_header.csv")
    out = fs.create(header_path, False)
    try:
        out.write(bytearray(_header(df).encode("utf-8")))
    finally:
        out.close()
    if not _concat(spark, fs, header_path, parts):
        out = fs.create(hpath(path), False)
        try:
            for src_path in [header_path, *parts]:
                src = fs.open(src_path)
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(src, out, conf, False)
                finally:
                    src.close()
        finally:
            out.close()
    elif not fs.rename(header_path, hpath(path)):
        raise OSError(f"could not move the joined file to {path}")
    # The part folder was made by this call just above.
    fs.delete(parts_path, True)
    return path


def _concat(spark: SparkSession, fs, target, sources) -> bool:
    """Append ``sources`` to ``target`` without copying, where the filesystem supports it.

    Returns False, having changed nothing, when the filesystem has no
    concatenation (local and most object stores).
    """
    if not sources:
        return True
    array = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(sources))
    for i, src in enumerate(sources):
        array[i] = src
    try:
        fs.concat(target, array)
    except Exception as exc:
        if "UnsupportedOperation" in type(exc).__name__ or "not supported" in str(exc).lower():
            return False
        raise
    return True


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported file back; every column is text."""
    return (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def save_result(spark: SparkSession, df: DataFrame, path: str, *, single_file: bool = True) -> DataFrame:
    """Compute ``df`` once, save it as CSV at ``path`` (see :func:`export_csv`) and return the computed rows.

    The rows are checkpointed to the session's checkpoint folder (shared
    storage on a cluster) first, so that writing the file and using the
    returned DataFrame read the same stored result instead of running the
    analysis twice.  Partition order, and with it the order of a sorted
    result, is kept in the file.
    """
    done = stored(df)
    export_csv(spark, done, path, single_file=single_file)
    return done
