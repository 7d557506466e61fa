"""Left outer equi-joins and dimension enrichment.

A dimension is broadcast only after its rows and bytes have been measured
against a bound; above that bound the join is left to Spark, which plans a
sort-merge join whose skewed partitions (a hub airport) adaptive execution
splits at run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tarmac.operators.columns import drop_columns, quoted

# Largest dimension shipped whole to every executor, in rows and in bytes
# (text lengths plus the fixed width of other columns).
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def _width(name: str, kind) -> Column:
    """Approximate bytes of one value: text and nested values by their
    length, everything else as eight bytes."""
    c = quoted(name)
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8)
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)) + F.lit(8)
    return F.lit(8)


def measure(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes of ``df`` from one aggregate, combined
    map-side, so only one small row per task is shuffled."""
    widths = [_width(f.name, f.dataType) for f in df.schema.fields]
    width = sum(widths[1:], widths[0]) if widths else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(width.cast("long")).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"] or 0)


def fits_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> bool:
    """True when ``df`` is within both broadcast bounds.

    Rows are counted first, which reads no attribute columns (Parquet
    answers from its footers when there is no filter); only a table within
    the row bound has its bytes summed, so a large table is never read whole
    just to be turned down.
    """
    if df.count() > max_rows:
        return False
    _, size = measure(df)
    return size <= max_bytes


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Mark ``df`` for broadcast when it is within both bounds."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def join_left_on(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join on ``left[left_key] == right[right_key]``, keeping both keys.

    Null keys never match. A left row matching k right rows appears k times;
    an unmatched one appears once with nulls on the right. Right rows with a
    null key are dropped before the size check, since they cannot match.
    """
    right = broadcast_if_small(right.where(right[right_key].isNotNull()), max_broadcast_rows)
    return left.join(right, left[left_key] == right[right_key], "left")


def join_left_using(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Left join on one or more columns both sides share; they appear once, first."""
    return left.join(right, key if isinstance(key, str) else list(key), "left")


def role_dimension(
    dim: DataFrame,
    dim_key: str,
    prefix: str,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Dimension columns prepared for one role: the join key under a private
    name, then every kept attribute as ``prefix + (rename.get(c) or c)``."""
    rename = rename or {}
    gone = set(drop) | {dim_key}
    kept = [c for c in dim.columns if c not in gone]
    return dim.where(quoted(dim_key).isNotNull()).select(
        quoted(dim_key).alias(f"_{prefix}key"),
        *[quoted(c).alias(prefix + rename.get(c, c)) for c in kept],
    )


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    prefix: str,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add one role of a dimension to a fact table.

    Fact columns named in ``drop`` are removed; dimension columns in ``drop``
    and the dimension key are not carried; the rest are prefixed. Rows match
    on exact equality, null keys match nothing, and a key held by k
    dimension rows yields k rows.
    """
    return enrich_roles(fact, dim, {fact_key: prefix}, dim_key, drop, rename, max_broadcast_rows)


def enrich_roles(
    fact: DataFrame,
    dim: DataFrame,
    roles: Mapping[str, str],
    dim_key: str,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Apply ``enrich`` once per ``{fact_key: prefix}`` role, in order.

    The dimension's size is measured once; when within bounds it is
    broadcast to every role's join, so the fact table is read once and
    never shuffled.
    """
    out = drop_columns(fact, drop)
    sides = {
        fact_key: role_dimension(dim, dim_key, prefix, drop, rename) for fact_key, prefix in roles.items()
    }
    # Every role reads the same dimension rows, so one measurement serves all.
    first = next(iter(sides.values()), None)
    small = first is not None and fits_broadcast(first, max_broadcast_rows)
    for fact_key, side in sides.items():
        key = side.columns[0]
        right = F.broadcast(side) if small else side
        out = out.join(right, out[fact_key] == right[key], "left").drop(key)
    return out


def key_multiplicity(dim: DataFrame, dim_key: str) -> DataFrame:
    """Rows per non-null dimension key: one small row per key."""
    return (
        dim.where(quoted(dim_key).isNotNull())
        .groupBy(quoted(dim_key).alias("_key"))
        .agg(F.count(F.lit(1)).alias("_matches"))
    )


def join_audit(
    fact: DataFrame,
    dim: DataFrame,
    roles: Mapping[str, str],
    dim_key: str,
) -> DataFrame:
    """Row counts of each role's left join, computed without running it.

    The fact is reduced to (role, key, rows) in one scan with a map-side
    combine, then matched against the per-key dimension counts.
    Columns: role, rows_in, rows_out, unmatched_rows, null_key_rows,
    multiplied_rows.
    """
    per_role = F.explode(
        F.array(*[F.struct(F.lit(role).alias("role"), F.col(k).alias("_key")) for k, role in roles.items()])
    )
    keyed = fact.select(per_role.alias("r")).select("r.role", "r._key")
    counts = keyed.groupBy("role", "_key").agg(F.count(F.lit(1)).alias("_rows"))
    # A role of an empty fact still gets its row of zeros.
    every = fact.sparkSession.createDataFrame([(role,) for role in roles.values()], "role string")
    counts = counts.unionByName(every.select("role", F.lit(None).cast(counts.schema["_key"].dataType).alias("_key"), F.lit(0).cast("long").alias("_rows")))
    matches = broadcast_if_small(key_multiplicity(dim, dim_key))
    joined = counts.join(matches, "_key", "left")
    m = F.coalesce(F.col("_matches"), F.lit(0))
    return joined.groupBy("role").agg(
        F.sum("_rows").alias("rows_in"),
        F.sum(F.col("_rows") * F.greatest(m, F.lit(1))).alias("rows_out"),
        F.sum(F.when(m == 0, F.col("_rows")).otherwise(0)).alias("unmatched_rows"),
        F.sum(F.when(F.col("_key").isNull(), F.col("_rows")).otherwise(0)).alias("null_key_rows"),
        F.sum(F.when(m >= 2, F.col("_rows")).otherwise(0)).alias("multiplied_rows"),
    )


def top_k_detail(
    df: DataFrame,
    key: str,
    measure: str,
    k: int,
    total_name: str = "total",
) -> DataFrame:
    """Every row of the ``k`` groups with the largest sum of ``measure``.

    Groups are ranked by total descending, null totals last, ties by
    ascending key with the null key last; a null key among them keeps its
    rows. Output: the key, the other columns in table order, then the
    group total. At most k keys are broadcast, so the detail is filtered
    in place without a shuffle.
    """
    totals = df.groupBy(key).agg(F.sum(measure).alias(total_name))
    top = totals.orderBy(F.col(total_name).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)
    top = top.select(F.col(key).alias("_top_key"), total_name)
    rest = [quoted(c) for c in df.columns if c != key]
    joined = df.join(F.broadcast(top), df[key].eqNullSafe(top["_top_key"]), "inner")
    return joined.select(quoted(key), *rest, F.col(total_name))
