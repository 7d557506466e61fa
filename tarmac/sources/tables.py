"""Table readers and writers.

Parquet keeps its stored schema. Delimited text is read with header names
and, unless a schema is given, types inferred from the values, which costs
one extra pass over the file; production jobs should pass ``schema``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet file of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema stored in its footer."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder.

    The table is ``<name>.parquet`` with its stored schema. A folder that
    holds the table only as delimited text, ``<name>.csv`` with a header
    row, is read with header names and inferred types instead.
    """
    try:
        return scan_parquet(spark, table_path(data_dir, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return scan_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv")


def scan_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    schema: StructType | str | None = None,
    escape: str = '"',
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text.

    Column names come from the header row. Without ``schema`` the types are
    inferred from the values. Unquoted empty fields read as null; quoted
    fields keep embedded separators and surrounding blanks. A quote inside
    a quoted field is written twice, as in standard CSV, unless ``escape``
    names another character.

    With ``multi_line`` a quoted field may hold line breaks. A file is then read
    by one task, so leave it off for large files without such fields.
    """
    reader = (
        spark.read.option("sep", sep).option("header", header).option("multiLine", multi_line).option("escape", escape)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", escape: str = '"') -> str:
    """Write ``df`` as delimited text with a header.

    Every field is quoted, so blanks at either end and line breaks survive.
    Nulls and empty strings are both written as empty fields.
    """
    (
        df.write.mode("errorifexists")
        .option("sep", sep)
        .option("escape", escape)
        .option("header", True)
        .option("quoteAll", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new folder and return the folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
