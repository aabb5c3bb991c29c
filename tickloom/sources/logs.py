"""Result storage: append-only Parquet tables and delimited exports.

Data is never overwritten or deleted. Inserts skip existing keys, and updates are appended as a
new ``revision`` of the affected rows. An interrupted job therefore loses no data and can be
completed by rerunning it. Each table assumes a single writer at a time.

For a keyed table, ``dated_by`` may name a timestamp column that is immutable per key, such as a trade's entry time.
Revisions are then partitioned by its month, and a write reads only the partitions of the incoming rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.cleaning import keep_latest
from tickloom.runtime import map_concurrently, materialize
from tickloom.sources.files import is_complete, list_names, glob_paths

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def log_exists(spark: SparkSession, path: str) -> bool:
    """Return whether anything has been committed to a table."""
    return bool(list_names(spark, path))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows with schema merging. Columns added later are null in older rows."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def collect_months(df: DataFrame, ts_col: str) -> set[date]:
    """Collect the distinct UTC months in ``ts_col``, each as the first day of the month."""
    return set(df.agg(F.collect_set(clock.utc_month(ts_col))).first()[0])


def get_time_range(df: DataFrame, ts_col: Column | str) -> list[datetime]:
    """Return the minimum and maximum timestamps, to bound a scan. Both default to the epoch if there are none."""
    bounds = df.agg(F.min(F.unix_micros(ts_col)), F.max(F.unix_micros(ts_col))).first()
    return [_EPOCH + timedelta(microseconds=micros or 0) for micros in bounds]


def append_log(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows, creating the table if it does not exist. New columns are allowed."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def append_new(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Append the rows whose key is not already in the table."""
    append_log(filter_new_rows(df, path, keys), path, partition_by)


def _list_month_partitions(df: DataFrame, path: str, dated_by: str) -> list[str]:
    """List a keyed table's partition paths for the months in ``df``, across all revisions."""
    months = ",".join(map(str, collect_months(df, dated_by)))
    return glob_paths(df.sparkSession, f"{path}/revision=*/month={{{months}}}")


def filter_new_rows(
    df: DataFrame, path: str, keys: Sequence[str], dated_by: str | None = None
) -> DataFrame:
    """Return the rows whose key is not in the table's files as of this call."""
    spark = df.sparkSession
    if not log_exists(spark, path):
        return df
    if not (
        scan_paths := _list_month_partitions(df, path, dated_by) if dated_by else [path]
    ):
        return df
    existing_df = (
        spark.read.schema(df.select(*keys).schema)
        .option("basePath", path)
        .parquet(*scan_paths)
    )
    return df.join(
        existing_df.select(*keys).distinct(), list(keys), "left_anti"
    ).select(*df.columns)


def scan_log(
    df: DataFrame,
    ts_col: str,
    symbol: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Apply optional symbol and inclusive UTC date filters that allow predicate pushdown and partition pruning."""
    has_month = "month" in df.columns
    if symbol:
        df = df.filter(F.col("symbol") == symbol)
    if start:
        start_ts = datetime.fromisoformat(start).replace(tzinfo=timezone.utc)
        df = df.filter(F.col(ts_col) >= start_ts)
        df = (
            df.filter(F.col("month") >= start_ts.date().replace(day=1))
            if has_month
            else df
        )
    if end:
        end_ts = datetime.fromisoformat(end).replace(tzinfo=timezone.utc)
        df = df.filter(F.col(ts_col) < end_ts + timedelta(days=1))
        df = df.filter(F.col("month") <= end_ts.date()) if has_month else df
    return df


def list_revisions(spark: SparkSession, path: str) -> list[int]:
    """List a keyed table's revision numbers in ascending order, skipping revisions without files."""
    revision_dirs = (
        name for name in list_names(spark, path) if name.startswith("revision=")
    )
    return sorted(
        int(name.partition("=")[2])
        for name in revision_dirs
        if log_exists(spark, f"{path}/{name}")
    )


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read the latest revision of each row of a keyed table."""
    return keep_latest(read_log(spark, path).drop("month"), keys, "revision").drop(
        "revision"
    )


def _read_candidate_revisions(
    df: DataFrame, path: str, dated_by: str | None
) -> DataFrame | None:
    """Read all stored revisions that could match a row in ``df``, or return ``None`` if there are none."""
    spark = df.sparkSession
    if not dated_by:
        return read_log(spark, path) if list_revisions(spark, path) else None
    if not (partition_paths := _list_month_partitions(df, path, dated_by)):
        return None
    return (
        spark.read.options(mergeSchema=True, basePath=path)
        .parquet(*partition_paths)
        .drop("month")
    )


def lookup_current_rows(
    lookup_df: DataFrame,
    path: str,
    keys: Sequence[str],
    on: Sequence[str] | None = None,
    dated_by: str | None = None,
) -> DataFrame:
    """Return the latest revision of the stored rows that match ``lookup_df``.

    ``on`` is the subset of ``keys`` to join on, by default all of them. Unmatched rows are dropped before revisions
    are resolved. Columns of ``lookup_df`` that are missing from the table are null.
    """
    empty_df = lookup_df.limit(0)
    if (existing_df := _read_candidate_revisions(lookup_df, path, dated_by)) is None:
        return empty_df
    matched_df = existing_df.unionByName(empty_df, allowMissingColumns=True).join(
        lookup_df, list(on or keys), "left_semi"
    )
    return keep_latest(matched_df, keys, "revision").drop("revision")


def _append_revision(
    df: DataFrame, path: str, revision: int, dated_by: str | None
) -> None:
    spark = df.sparkSession
    revision_dir = f"{path}/revision={revision}"
    if not dated_by:
        append_log(df, revision_dir)
        return
    append_log(
        df.withColumn("month", clock.utc_month(dated_by)), revision_dir, ["month"]
    )
    if not list_revisions(spark, path):
        # An empty partitioned write creates no data files, so write one from which readers can infer the schema.
        append_log(df.limit(0), f"{revision_dir}/month=1970-01-01")


def insert_rows(
    df: DataFrame, path: str, keys: Sequence[str], dated_by: str | None = None
) -> None:
    """Insert rows with new keys into a keyed table, creating it if it does not exist."""
    if (
        log_exists(df.sparkSession, path)
        and (existing_df := _read_candidate_revisions(df, path, dated_by)) is not None
    ):
        df = df.join(existing_df, list(keys), "left_anti").select(*df.columns)
    _append_revision(df, path, 0, dated_by)


def insert_with_row_ids(df: DataFrame, path: str, dated_by: str | None = None) -> None:
    """Insert rows into a keyed table, generating ``row_id`` values above its maximum across all partitions."""
    spark, max_row_id = df.sparkSession, 0
    if log_exists(spark, path):
        max_row_id = (
            spark.read.schema("row_id bigint")
            .parquet(path)
            .agg(F.max("row_id"))
            .first()[0]
            or 0
        )
    numbered_df = df.withColumn(
        "row_id", max_row_id + 1 + F.monotonically_increasing_id()
    )
    # Materialize the IDs before the shuffle by month, where a task retry could otherwise produce duplicates.
    _append_revision(
        materialize(numbered_df) if dated_by else numbered_df, path, 0, dated_by
    )


def update_rows(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    on: Sequence[str] | None = None,
    dated_by: str | None = None,
) -> DataFrame:
    """Apply ``updates`` to the stored rows that match the join keys ``on``, which default to ``keys``.

    Other rows and columns are unchanged, and rows that already have the new values are skipped.
    Returns the changed rows, with their previous values in the ``old`` struct.
    """
    spark, updates = updates.sparkSession, materialize(updates)
    on = list(on or keys)
    update_cols = [name for name in updates.columns if name not in (*on, dated_by)]
    changed_df = materialize(
        lookup_current_rows(updates, path, keys, on, dated_by)
        .join(updates.select(*on, F.struct(*update_cols).alias("_new")), on)
        .withColumn("old", F.struct(*update_cols))
        .filter(~F.col("old").eqNullSafe(F.col("_new")))
        .withColumns({name: F.col("_new")[name] for name in update_cols})
        .drop("_new")
    )
    _append_revision(
        changed_df.drop("old"), path, list_revisions(spark, path)[-1] + 1, dated_by
    )
    return changed_df


def compact(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    target_path: str,
    dated_by: str | None = None,
) -> None:
    """Compact a keyed table's accumulated revisions by copying its current rows to ``target_path`` as one revision."""
    insert_rows(read_current(spark, path, keys), target_path, keys, dated_by)


def make_run_timestamp() -> str:
    """Return the current UTC time as a sortable string that identifies a run or version."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete snapshot of a table that each run writes in full to ``<path>/run=<timestamp>``."""
    for name in reversed(list_names(spark, path)):
        if is_complete(spark, f"{path}/{name}"):
            return spark.read.parquet(f"{path}/{name}")
    raise FileNotFoundError(f"No run has finished writing {path}.")


def write_reports(out_dir: str, /, **reports: DataFrame) -> None:
    """Append each report to ``<out_dir>/reports/<name>``, with the run timestamp in a ``run`` column."""
    spark = next(iter(reports.values())).sparkSession
    run_ts = F.lit(make_run_timestamp())
    map_concurrently(
        spark,
        lambda name: append_log(
            reports[name].withColumn("run", run_ts), f"{out_dir}/reports/{name}"
        ),
        reports,
    )


def write_delimited(df: DataFrame, out_dir: str) -> None:
    """Write semicolon-delimited CSV with a header to a new ``run=<timestamp>`` directory."""
    df.write.csv(f"{out_dir}/run={make_run_timestamp()}", sep=";", header=True)
