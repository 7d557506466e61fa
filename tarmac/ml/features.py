"""Categorical indexing, one-hot encoding and feature assembly.

Indexes follow MLlib's ``frequencyDesc`` order: the most frequent value
gets 0, ties go to the smaller value. One-hot vectors drop the last
category (it is encoded as all zeros), so a column with n categories takes
n - 1 positions. Vectors stay sparse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ranking import row_number_within


def string_index(df: DataFrame, column: str, handle_invalid: str = "error") -> DataFrame:
    """Add ``<column>_index``: the value's frequency rank as a double.

    Unseen or null values raise by default; ``handle_invalid`` may be
    'skip' or 'keep' as in MLlib.
    """
    indexer = StringIndexer(
        inputCol=column, outputCol=f"{column}_index", handleInvalid=handle_invalid, stringOrderType="frequencyDesc"
    )
    return indexer.fit(df).transform(df)


def index_all_except(df: DataFrame, exclude: Sequence[str], handle_invalid: str = "error") -> DataFrame:
    """Index every column not in ``exclude``, in table order, with one
    multi-column indexer (one pass over the data for all vocabularies)."""
    cols = [c for c in df.columns if c not in set(exclude)]
    indexer = StringIndexer(
        inputCols=cols, outputCols=[f"{c}_index" for c in cols], handleInvalid=handle_invalid,
        stringOrderType="frequencyDesc",
    )
    return indexer.fit(df).transform(df)


def one_hot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode index columns as sparse vectors ``<column>_encoded`` of width
    n - 1; a column with a single category is rejected."""
    encoder = OneHotEncoder(inputCols=list(columns), outputCols=[f"{c}_encoded" for c in columns], dropLast=True)
    return encoder.fit(df).transform(df)


def assemble_features(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """Concatenate vectors and numbers, in list order, into one vector."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def feature_pipeline(df: DataFrame, stages: list) -> tuple[PipelineModel, DataFrame]:
    """Fit the stages in order and transform ``df`` with the fitted model."""
    model = Pipeline(stages=stages).fit(df)
    return model, model.transform(df)


def training_frame(df: DataFrame, label_col: str, features: str = "features") -> DataFrame:
    """Reduce a transformed table to ``label`` and ``features``."""
    return df.select(F.col(label_col).cast("double").alias("label"), F.col(features).alias("features"))


def feature_stages(
    categorical: Sequence[str],
    numeric: Sequence[str],
    label: str | None = None,
    handle_invalid: str = "error",
) -> list:
    """Stages from declared column lists: index and one-hot the categorical
    columns, index the label (not encoded), then assemble the encoded
    categorical columns followed by the numeric ones into ``features``."""
    cats = list(categorical)
    stages: list = [
        StringIndexer(
            inputCols=cats, outputCols=[f"{c}_index" for c in cats], handleInvalid=handle_invalid,
            stringOrderType="frequencyDesc",
        ),
        OneHotEncoder(inputCols=[f"{c}_index" for c in cats], outputCols=[f"{c}_encoded" for c in cats], dropLast=True),
    ]
    if label is not None:
        stages.append(
            StringIndexer(inputCol=label, outputCol="label", handleInvalid=handle_invalid, stringOrderType="frequencyDesc")
        )
    stages.append(VectorAssembler(inputCols=[f"{c}_encoded" for c in cats] + list(numeric), outputCol="features"))
    return stages


def encode_unseen(model: PipelineModel, df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Transform rows with fitted ``feature_stages``, unseen categories included.

    A category that the fitted rows lack is encoded like the last one, which has
    no slot: as zeros.
    """
    indexer, *rest = model.stages
    keep = indexer.copy().setHandleInvalid("keep")
    out = keep.transform(df)
    for column, labels in zip(categorical, indexer.labelsArray, strict=True):
        index = F.least(F.col(f"{column}_index"), F.lit(float(len(labels) - 1)))
        # The encoder reads the number of categories from its own model, not from here.
        out = out.withColumn(f"{column}_index", index)
    return PipelineModel(stages=rest).transform(out)


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The indexer's vocabulary as a distributed table.

    One row per column and distinct non-null value: column_name,
    column_position (1-based, in ``df``), value, rows, value_index (the
    ``frequencyDesc`` index as a double). Counting is combined map-side and
    the ranking is spread over range partitions, so no vocabulary passes
    through one task.
    """
    positions = {c: i + 1 for i, c in enumerate(df.columns)}
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(positions[c]).cast("int").alias("column_position"),
                    F.col(c).cast("string").alias("value"),
                )
                for c in columns
            ]
        )
    )
    counts = (
        df.select(cells.alias("cell"))
        .select("cell.*")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "column_position", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    ranked = row_number_within(counts, ["column_position"], [F.col("rows").desc(), F.col("value").asc()], "_rank")
    return ranked.select(
        "column_name", "column_position", "value", "rows", (F.col("_rank") - 1).cast("double").alias("value_index")
    )


def fitted_layout(index_model, categorical: Sequence[str], numeric: Sequence[str]) -> list[tuple[int, str, str | None]]:
    """(position, source column, category) of every feature-vector slot,
    read from the fitted multi-column indexer of ``feature_stages``.

    Each categorical block holds its categories in index order without the
    last one (encoded as all zeros); numeric columns follow, one slot each.
    The vocabularies already live in the fitted model, so this reads no data.
    """
    slots: list[tuple[int, str, str | None]] = []
    for column, labels in zip(categorical, index_model.labelsArray):
        slots.extend((len(slots), column, value) for value in labels[:-1])
    slots.extend((len(slots), column, None) for column in numeric)
    return slots
