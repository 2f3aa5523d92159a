"""Binary files that Spark tasks write to and read from a shared folder, and tables kept beside them."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from featgrid.session import fresh_dir


def shared_url(spark: SparkSession, folder: str) -> str:
    """A folder as tasks open it: a path without a scheme lies in the session's default file system, as for Spark itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    url = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()
    scheme, _, rest = url.partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}://{rest.removeprefix('//')}"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URL, and the path in it."""
    return fs.FileSystem.from_uri(path)


def write_file(path: str, parts: Iterable[bytes]) -> None:
    """Write a file that appears whole under its name, however often its task is tried."""
    system, name = opened(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    unfinished = f"{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as out:
        for part in parts:
            out.write(part)
    system.move(unfinished, name)


#: Removes the files of a query's shuffles as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to a new table in the shared folder: later steps read it and repeat nothing.

    What was shuffled for it is no longer needed then, and is removed from the executors' disks.
    """
    spark = rows.sparkSession
    path, before = fresh_dir(spark, name), spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(rows.schema).parquet(path)
    table.stored_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`stored` returned, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.stored_path)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def id_frame(rows: Sequence[tuple], columns: list[str], ids: tuple[str, ...] = ("doc_id",)) -> pd.DataFrame:
    """Rows for Spark whose ids keep all digits; pandas alone would turn integers beside a null into doubles."""
    values = zip(*rows, strict=True) if rows else [()] * len(columns)
    return pd.DataFrame({name: pd.array(column, "Int64") if name in ids else list(column) for name, column in zip(columns, values, strict=True)})
