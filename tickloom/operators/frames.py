"""DataFrame helpers for evaluating generated expressions, repartitioning and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.runtime import broadcast_rows, materialize, partition_rows

_SALT_BUCKETS = 64


def derive(rows: DataFrame, /, *steps: Mapping[str, str], **columns: str) -> DataFrame:
    """Add or replace columns from SQL expressions. Steps can reference earlier ones; keyword columns come last."""
    for step in filter(None, (*steps, columns)):
        rows = rows.withColumns({name: F.expr(sql) for name, sql in step.items()})
    return rows


def project(rows: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` SQL expressions, followed by the aliased expressions in ``columns``."""
    return rows.selectExpr(
        *kept, *(f"{sql} AS `{name}`" for name, sql in columns.items())
    )


def struct_expr(**fields: object) -> str:
    """Build a SQL ``named_struct`` expression from the given field expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def derive_once(rows: DataFrame, /, *steps: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, such as array searches, so that each is evaluated once per row.

    Spark inlines a projected expression into downstream filters and lambdas wherever it can. Generator
    output is never inlined, so wrapping the columns in a generator prevents repeated evaluation.
    """
    for step in filter(None, steps):
        rows = rows.select(
            "*",
            F.inline(
                F.array(F.struct(*(expr.alias(name) for name, expr in step.items())))
            ),
        )
    return rows


def explode_variants(
    rows: DataFrame, kept: Sequence[str], variants: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Explode each row into one row per variant. All variants must define expressions for the same new columns."""
    return rows.selectExpr(
        *kept,
        f"inline(array({', '.join(struct_expr(**variant) for variant in variants)}))",
    )


def union_sources(
    dfs: Mapping[str, DataFrame], source_col: str = "source"
) -> DataFrame:
    """Union DataFrames by column name, recording each row's source in ``source_col``."""
    labelled_dfs = (df.withColumn(source_col, F.lit(name)) for name, df in dfs.items())
    return reduce(
        lambda acc, rows: acc.unionByName(rows, allowMissingColumns=True), labelled_dfs
    )


def count_each(**dfs: DataFrame) -> DataFrame:
    """Return a single row with the row count of each named DataFrame."""
    unioned = union_sources({name: df.select() for name, df in dfs.items()})
    return unioned.agg(
        *(F.count_if(F.col("source") == name).alias(name) for name in dfs)
    )


def with_subtotals(
    rows: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str],
    *agg_exprs: Column,
    total_label: str = "all",
) -> DataFrame:
    """Aggregate per key over every subset of the string ``dimensions`` in a single grouping-sets aggregation.

    Rolled-up dimensions are set to ``total_label`` to distinguish them from nulls in the data.
    """
    subsets = (
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    )
    grouped = rows.groupingSets(
        [[*keys, *subset] for subset in subsets], *keys, *dimensions
    )
    dimension_cols = {
        name: F.when(F.getbit("_summed", F.lit(bit)) == 1, total_label).otherwise(
            F.col(name)
        )
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        grouped.agg(F.grouping_id().alias("_summed"), *agg_exprs)
        .withColumns(dimension_cols)
        .drop("_summed")
    )


def estimate_partitions(rows: DataFrame, weight: float = 1) -> int:
    """Estimate the partition count that keeps tasks small when each input row produces ``weight`` narrow rows.

    This triggers a count, so ``rows`` should be a stored table.
    """
    return ceil(weight * rows.count() / partition_rows(rows.sparkSession))


def widen(rows: DataFrame, *keys: str, at_least: int) -> DataFrame:
    """Repartition by ``keys`` before an aggregation or join if it could get fewer than ``at_least`` partitions.

    Regardless of the shuffle partition setting, adaptive query execution may coalesce to one partition per core.
    """
    spark = rows.sparkSession
    guaranteed = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows if at_least <= guaranteed else rows.repartition(at_least, *keys)


def spread(rows: DataFrame, *keys: str, at_least: int = 0) -> DataFrame:
    """Repartition by ``keys`` into ``at_least`` or more partitions before work that is CPU-heavy for its input size.

    Adaptive query execution (AQE) coalesces partitions by size, which would leave cores idle. An explicit
    partition count prevents this. The count is omitted only if the session relies on AQE (more than four
    shuffle partitions per core) and one partition per core is enough.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    if partitions > 4 * cores:
        return (
            rows.repartition(*keys)
            if at_least <= cores
            else rows.repartition(at_least, *keys)
        )
    return rows.repartition(max(partitions, at_least), *keys)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a narrow lookup table with one row per key to ``rows``, which may be skewed on the join key.

    The lookup is eagerly materialized and counted. A small lookup is broadcast to avoid shuffling
    ``rows``. Otherwise it is replicated per salt bucket to distribute a hot key across many tasks. The
    salt is derived from the input partition ID, so it is stable across task retries.
    """
    lookup = materialize(lookup)
    if lookup.count() <= broadcast_rows(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(keys), how)
    salted = rows.withColumn("_salt", F.spark_partition_id() % _SALT_BUCKETS)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
