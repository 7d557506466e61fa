"""User-defined functions.

A user's per-row Python function is wrapped as an Arrow-batched UDF: rows
travel to the Python worker in Arrow record batches rather than one pickle
per row, which is the fast path for Python row logic in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def apply_udf(
    df: DataFrame,
    fn: Callable,
    return_type: DataType | str,
    inputs: Sequence[str | Column],
    output: str,
) -> DataFrame:
    """Append column ``output`` computed by ``fn`` on each row's ``inputs``.

    ``fn`` receives one Python value per input column and returns a value of
    ``return_type``; returning ``None`` gives null.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(output, udf(*[F.col(c) if isinstance(c, str) else c for c in inputs]))
