"""The sex classifier on baby_names: vocabularies, feature layout, training
frames, the fitted model and its training AUC.

Training rows are those whose sex, trimmed and upper-cased, is F or M and
whose name, state and year are present. Features are name one-hot, state
one-hot (each dropping its last category) and the raw year; the label is
the sex index, so label 1 is the rarer sex.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tarmac.functions.scalars import normalized_sex
from tarmac.ml.backoff import backoff_share
from tarmac.ml.classify import area_under_roc, coefficient_table, fit_classifier, fit_logistic, rank_auc_grouped
from tarmac.ml.features import category_index, encode_unseen, feature_pipeline, feature_stages, training_frame
from tarmac.plans.names import kept_flag
from tarmac.plans.tables import baby_names

CATEGORICAL = ["name", "state"]
NUMERIC = ["year"]
LABEL = "sex"


def training_rows(b: DataFrame) -> DataFrame:
    """Rows the classifier learns from, with sex normalised."""
    return b.where(kept_flag()).withColumn("sex", normalized_sex("sex"))


def index_name_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct name with its row count and frequency index."""
    idx = category_index(baby_names(spark, data_dir), ["name"])
    return idx.select(F.col("value").alias("name"), "rows", F.col("value_index").alias("name_index"))


def index_all_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of every column except year and count."""
    b = baby_names(spark, data_dir)
    return category_index(b, [c for c in b.columns if c not in ("year", "count")])


def _layout(kept: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    idx = category_index(kept, CATEGORICAL)
    sizes = {r["column_name"]: r["n"] for r in idx.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return idx, sizes


def one_hot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot of every name and state category in its one-hot block; the last
    category has no slot."""
    idx, sizes = _layout(training_rows(baby_names(spark, data_dir)))
    width = F.col("_n") - 1
    sized = idx.join(
        spark.createDataFrame(list(sizes.items()), "column_name string, _n bigint"), "column_name"
    )
    return sized.select(
        "column_name",
        F.col("value").alias("category"),
        F.col("value_index").cast("int").alias("category_index"),
        width.cast("int").alias("width"),
        F.when(F.col("value_index") < width, F.col("value_index")).cast("int").alias("slot"),
    )


def feature_vector_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column and category every position of the feature vector holds."""
    idx, sizes = _layout(training_rows(baby_names(spark, data_dir)))
    name_width = sizes.get("name", 0) - 1
    state_width = sizes.get("state", 0) - 1
    offset = F.when(F.col("column_name") == "name", F.lit(0)).otherwise(F.lit(name_width))
    width = F.when(F.col("column_name") == "name", F.lit(name_width)).otherwise(F.lit(state_width))
    blocks = idx.where(F.col("value_index") < width).select(
        (offset + F.col("value_index")).cast("int").alias("position"),
        F.col("column_name").alias("source_column"),
        F.col("value").alias("category"),
    )
    schema = StructType(
        [StructField("position", IntegerType()), StructField("source_column", StringType()), StructField("category", StringType())]
    )
    year = spark.createDataFrame([(name_width + state_width, "year", None)], schema)
    return blocks.unionByName(year)


def build_sex_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """label and features for every training row."""
    kept = training_rows(baby_names(spark, data_dir))
    _, transformed = feature_pipeline(kept, feature_stages(CATEGORICAL, NUMERIC, LABEL))
    return training_frame(transformed, "label")


def declared_stage_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training frame from declared column lists: name and state one-hot,
    then year and count; rows without a count are left out."""
    kept = training_rows(baby_names(spark, data_dir)).where(F.col("count").isNotNull())
    _, transformed = feature_pipeline(kept, feature_stages(CATEGORICAL, ["year", "count"], LABEL))
    return training_frame(transformed, "label")


def _train(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, dict]:
    return fit_classifier(training_rows(baby_names(spark, data_dir)), CATEGORICAL, NUMERIC, LABEL)


def train_sex_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the standard model (ten iterations, penalty 0.3, 80% L1) and
    report its exact training AUC with the fitted intercept."""
    _, m = _train(spark, data_dir)
    schema = (
        "positive_class string, training_rows bigint, feature_width int, area_under_roc double, "
        "nonzero_coefficients int, intercept double"
    )
    row = (
        m["positive_class"], m["training_rows"], m["feature_width"], m["area_under_roc"],
        m["nonzero_coefficients"], m["intercept"],
    )
    return spark.createDataFrame([row], schema)


def training_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbinned training AUC of the standard model with the class sizes."""
    _, m = _train(spark, data_dir)
    return spark.createDataFrame(
        [(m["area_under_roc"], m["positive_rows"], m["negative_rows"])],
        "area_under_roc double, positive_rows bigint, negative_rows bigint",
    )


def fit_sex_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard model's coefficient at every feature position, plus the
    intercept as a row with a null position.

    Positions, columns and categories come from the fitted indexer of the
    same pipeline, so each coefficient sits beside the slot it was fitted
    for; the table has one row per model parameter.
    """
    model, m = _train(spark, data_dir)
    table = coefficient_table(model, CATEGORICAL, NUMERIC)
    last = pa.Table.from_pylist([{"source_column": "intercept", "coefficient": m["intercept"]}], table.schema)
    return spark.createDataFrame(pa.concat_tables([table, last]))


def name_initial_classifier_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training AUC of an unpenalised logistic regression on the one-hot
    first letter of the name.

    With one categorical feature and no penalty the fitted probability of
    each initial is that initial's share of label-1 rows, so the model is
    computed in closed form from per-initial counts and its AUC is the exact
    rank AUC of those shares (ties count one half).
    """
    kept = training_rows(baby_names(spark, data_dir))
    sizes = kept.groupBy("sex").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {r["sex"]: r["n"] for r in sizes}
    positive = "M" if counts.get("M", 0) <= counts.get("F", 0) else "F"
    per_initial = kept.groupBy(F.substring("name", 1, 1).alias("initial")).agg(
        F.sum(F.when(F.col("sex") == positive, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("sex") == positive, 0).otherwise(1)).alias("neg"),
    )
    scored = per_initial.withColumn("score", F.col("pos") / (F.col("pos") + F.col("neg")))
    auc = rank_auc_grouped(scored, "score", "pos", "neg")
    initials = per_initial.count()
    return auc.select("area_under_roc", F.lit(initials).cast("int").alias("initials"), "positive_rows", "negative_rows")


def predict_missing_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely sex of every row that lacks a usable one.

    Shares of boys are learnt by ever finer groups: the end of the name, the name
    whatever its case, the name as written, and that by state and by decade. A name
    or state never seen falls back on the coarser groups.
    """
    b = baby_names(spark, data_dir)
    plain = F.lower(F.trim("name"))
    decade = F.floor(F.col("year") / 10)
    levels = [
        {"end": F.right(plain, F.lit(2))},
        {"plain": plain},
        {"name": F.col("name")},
        {"name": F.col("name"), "state": F.col("state")},
        {"name": F.col("name"), "decade": decade},
    ]
    missing = b.where(~F.coalesce(normalized_sex("sex").isin("F", "M"), F.lit(False)))
    # Rows that agree in all that counts are predicted once.
    cases = missing.select("name", "state", "year").distinct()
    scored = backoff_share(training_rows(b), cases, F.col("sex") == "M", levels)
    scored = scored.withColumnsRenamed({c: f"_{c}" for c in cases.columns})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cases.columns]
    return missing.join(scored, same).select(
        "state", "year", "name", "count",
        F.when(F.col("share") > 0.5, "M").otherwise("F").alias("predicted_sex"),
        F.col("share").alias("male_probability"),
    )


def tune_sex_classifier(
    spark: SparkSession, data_dir: str, last_year: int = 2004, penalties: tuple[float, ...] = (0.3, 0.03, 0.003, 0.0003)
) -> DataFrame:
    """Fit the classifier under several penalties on the years up to ``last_year``,
    judge each on the later ones, and mark the best.

    Names and states that only later years have are encoded as zeros. The area is
    null where the later years hold one sex only.
    """
    kept = training_rows(baby_names(spark, data_dir))
    model, train = feature_pipeline(kept.where(F.col("year") <= last_year), feature_stages(CATEGORICAL, NUMERIC, LABEL))
    train = training_frame(train, "label").persist()
    later = encode_unseen(model, kept.where(F.col("year") > last_year), CATEGORICAL)
    later = training_frame(later, "label").persist()
    sizes = [train.count(), later.count()]
    both = later.select("label").distinct().count() == 2
    found = []
    for penalty in penalties:
        fitted = fit_logistic(train, reg=penalty)
        area = area_under_roc(fitted, later) if both else None
        found.append((float(penalty), *sizes, int(fitted.coefficients.numNonzeros()), area))
    train.unpersist()
    later.unpersist()
    best = max(found, key=lambda row: (-1 if row[4] is None else row[4], row[0]))
    rows = [(*row, row is best and row[4] is not None) for row in found]
    shape = "regularisation double, training_rows bigint, validation_rows bigint, nonzero_coefficients int, area_under_roc double, chosen boolean"
    return spark.createDataFrame(rows, shape)


_KEPT = "upper(trim(sex)) IN ('F', 'M') AND name IS NOT NULL AND state IS NOT NULL AND year IS NOT NULL"

INDEX_NAME_CATEGORIES_SQL = """
SELECT name, count(*) AS rows, CAST(row_number() OVER (ORDER BY count(*) DESC, name) - 1 AS DOUBLE) AS name_index
FROM baby_names WHERE name IS NOT NULL GROUP BY name
"""

INDEX_ALL_CATEGORICALS_SQL = """
WITH v AS (
  SELECT 'state' AS column_name, 1 AS column_position, state AS value FROM baby_names
  UNION ALL SELECT 'sex', 2, sex FROM baby_names
  UNION ALL SELECT 'name', 4, name FROM baby_names)
SELECT column_name, CAST(column_position AS INTEGER) AS column_position, value, count(*) AS rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS DOUBLE) AS value_index
FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

_KEPT_INDEX = f"""
WITH k AS (SELECT * FROM baby_names WHERE {_KEPT}),
v AS (SELECT 'name' AS column_name, name AS value FROM k UNION ALL SELECT 'state', state FROM k),
i AS (SELECT column_name, value,
             row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS idx,
             count(*) OVER (PARTITION BY column_name) AS n
      FROM v GROUP BY 1, 2)"""

ONE_HOT_LAYOUT_SQL = f"""{_KEPT_INDEX}
SELECT column_name, value AS category, CAST(idx AS INTEGER) AS category_index, CAST(n - 1 AS INTEGER) AS width,
       CAST(CASE WHEN idx < n - 1 THEN idx END AS INTEGER) AS slot
FROM i
"""

FEATURE_VECTOR_LAYOUT_SQL = f"""{_KEPT_INDEX},
w AS (SELECT max(n) FILTER (WHERE column_name = 'name') - 1 AS nw,
             max(n) FILTER (WHERE column_name = 'state') - 1 AS sw FROM i)
SELECT CAST(CASE WHEN column_name = 'name' THEN idx ELSE nw + idx END AS INTEGER) AS position,
       column_name AS source_column, value AS category
FROM i, w WHERE idx < CASE WHEN column_name = 'name' THEN nw ELSE sw END
UNION ALL
SELECT CAST(nw + sw AS INTEGER), 'year', NULL FROM w
"""

NAME_INITIAL_CLASSIFIER_AUC_SQL = f"""
WITH k AS (SELECT upper(trim(sex)) AS sex, name FROM baby_names WHERE {_KEPT}),
c AS (SELECT CASE WHEN count(*) FILTER (WHERE sex = 'M') <= count(*) FILTER (WHERE sex = 'F') THEN 'M' ELSE 'F' END
             AS positive FROM k),
g AS (SELECT substr(name, 1, 1) AS initial, count(*) FILTER (WHERE sex = positive) AS pos,
             count(*) FILTER (WHERE sex <> positive) AS neg
      FROM k, c GROUP BY 1),
s AS (SELECT CAST(pos AS DOUBLE) / (pos + neg) AS score, sum(pos) AS p, sum(neg) AS n FROM g GROUP BY 1),
r AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM s)
SELECT CAST(sum(p * (below + n / 2.0)) AS DOUBLE) / (CAST(sum(p) AS DOUBLE) * CAST(sum(n) AS DOUBLE)) AS area_under_roc,
       (SELECT CAST(count(*) AS INTEGER) FROM g) AS initials,
       CAST(sum(p) AS BIGINT) AS positive_rows, CAST(sum(n) AS BIGINT) AS negative_rows
FROM r
"""
