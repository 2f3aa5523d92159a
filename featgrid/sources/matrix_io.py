"""Reading and writing feature matrices as headerless CSV.

A saved matrix has no header, so field position carries the meaning: the entity
id first, then the features in declaration order, then optional trailing
columns such as a label. Doubles are written by Spark's CSV writer with as
many digits as needed to read back the same double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featgrid.functions.scalars import NUMBER_PATTERN
from featgrid.sources.tables import CSV_DIALECT


def write_matrix_csv(matrix: DataFrame, path: str, num_files: int | None = None) -> None:
    """Save a matrix as headerless CSV part files, replacing the folder as a whole.

    ``num_files`` merges the output into that many files without a shuffle
    when it lowers the partition count.
    """
    out = matrix.coalesce(num_files) if num_files else matrix
    out.write.mode("overwrite").options(**CSV_DIALECT).csv(path)


def positional_schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def read_matrix_csv(spark: SparkSession, path, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """Read a headerless matrix by position with a declared schema; a bad field fails the read.

    Text features may hold line breaks; files are then read by one task each, so it has to be asked for.
    """
    return spark.read.schema(schema).options(**CSV_DIALECT, multiLine=line_breaks, mode="FAILFAST").csv(path)


def parse_matrix_lines(lines: DataFrame, line_col: str = "line", width: int | None = None) -> DataFrame:
    """Parse comma-separated numeric lines into ``id``, ``features`` and ``label``.

    Blank lines are skipped. The first field is the id, the last the label and
    the fields between are the features. A field that is not a number raises,
    whatever the session's ANSI setting, so a malformed line fails the job
    instead of being dropped. So does a line without exactly ``width`` fields,
    or without any feature where no width is given.
    """
    split = F.split(F.col(line_col), ",")
    complete = F.size(split) == width if width else F.size(split) >= 3
    fields = F.when(complete, split).otherwise(F.raise_error(F.concat(F.lit("wrong number of fields in matrix line: "), F.col(line_col))))
    n = F.size(fields)

    def number(x):
        plain = F.when(F.trim(x).rlike(NUMBER_PATTERN), F.trim(x).try_cast("double"))
        return F.coalesce(plain, F.raise_error(F.concat(F.lit("not a number in matrix line: "), x)))

    values = F.transform(fields, number)
    first = F.trim(fields.getItem(0))
    return lines.where(F.trim(F.col(line_col)) != "").select(
        F.coalesce(first.try_cast("long"), F.raise_error(F.concat(F.lit("bad id in matrix line: "), first))).alias("id"),
        F.slice(values, 2, n - 2).alias("features"),
        F.element_at(values, -1).alias("label"),
    )


def compact_lines(lines: DataFrame, path: str, num_files: int, line_col: str = "line") -> None:
    """Write every non-blank line, repeats kept, as plain text into ``num_files`` files."""
    (
        lines.where(F.col(line_col) != "")
        .select(F.col(line_col).alias("value"))
        .repartition(num_files)
        .write.mode("overwrite")
        .text(path)
    )


def read_lines(spark: SparkSession, path) -> DataFrame:
    """Read text part files back as one ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")
