"""Change log health metrics: backlog, capture lag, hot keys, transactions and anomalies.

A feed may deliver a row more than once, so counts use distinct log rows unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions.lsn import ZERO_LSN, lsn_to_hex
from rowferry.functions.numbers import row_hash
from rowferry.functions.times import millis_between
from rowferry.layouts import Layout, stacked_fields
from rowferry.operators.changes import (
    BEFORE_UPDATE,
    DELETE,
    INSERT,
    LOG_ORDER,
    LOG_TIMES,
    TABLE_AND_KEY,
    UPDATE,
    distinct_changes,
    has_op,
    is_change,
    is_known_op,
    is_pending,
    get_stacked_log_rows,
)
from rowferry.operators.ordered import NearestNonNull, OrderedGroups
from rowferry.operators.profile import DISTINCT_SKETCH_BITS
from rowferry.sources.frames import create_small_df

OPERATION_COUNTS = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}


def capture_status(log: DataFrame, checkpoints: Mapping[str, str | None]) -> DataFrame:
    """Report each table's LSN range, whether a CDC run is due, and its backlog."""
    pending = is_pending(checkpoints)

    # Group all unlisted tables together so the global max LSN is computed over only a few rows.
    listed_table = F.when(F.col("table_name").isin(*checkpoints), F.col("table_name"))
    lsn_ranges = log.groupBy(listed_table.alias("table_name")).agg(
        lsn_to_hex(F.min("start_lsn")).alias("first_lsn"),
        lsn_to_hex(F.max("start_lsn")).alias("last_lsn"),
    )
    pending_rows = (
        log.where(pending).select("table_name", *LOG_ORDER, "commit_time").distinct()
    )
    backlog = pending_rows.groupBy("table_name").agg(
        F.count("*").alias("pending_rows"), F.min("commit_time").alias("oldest_pending")
    )
    tables = create_small_df(
        log.sparkSession,
        checkpoints.items(),
        "table_name string, last_processed_lsn string",
    )
    return (
        tables.join(lsn_ranges, "table_name", "full")
        .withColumn("max_lsn", F.expr(f"coalesce(max(last_lsn) OVER (), '{ZERO_LSN}')"))
        .where("table_name IS NOT NULL")
        .join(backlog, "table_name", "left")
        .selectExpr(
            "table_name",
            "first_lsn",
            "last_lsn",
            "max_lsn",
            "last_processed_lsn",
            "NOT (last_processed_lsn <=> max_lsn) AS has_changes",
            "coalesce(pending_rows, 0) AS pending_rows",
            "oldest_pending",
        )
    )


def expirable_days(log: DataFrame, checkpoints: Mapping[str, str | None]) -> DataFrame:
    """Count stored and unread log rows per table and day, and flag the days that can expire.

    The log is purged oldest first, so a day can expire only once the CDC load has read it and all
    earlier days. All rows of a table without a checkpoint are unread.
    """
    checkpointed_tables = [
        table for table, lsn in checkpoints.items() if lsn is not None
    ]
    is_unread = is_pending(checkpoints) | ~F.col("table_name").isin(checkpointed_tables)
    daily_counts = log.groupBy(
        "table_name", F.expr("date(commit_time) AS commit_date")
    ).agg(F.count("*").alias("log_rows"), F.count_if(is_unread).alias("unread_rows"))
    running_window = Window.partitionBy("table_name").orderBy("commit_date")
    return daily_counts.withColumn(
        "can_expire", F.sum("unread_rows").over(running_window) == 0
    )


def find_sequence_anomalies(log: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Find log rows that indicate missing or invalid data, returning one row per ``finding``.

    * ``unknown_op``: the operation code is not recognized.
    * ``lone_before``, ``lone_after``: the other image of an update is missing.
    * ``insert_of_live``, ``change_of_deleted``: the change conflicts with the key's previous one.
    * ``image_gap``: the old values do not match the previous change's after-image.
    """
    # Images are only compared for equality, so shuffle a 128-bit hash instead of the full row.
    value_columns = [field.name for field in stacked_fields(layouts)]
    image_hash = F.struct(row_hash(value_columns, 1), row_hash(value_columns, 2)).alias(
        "image"
    )
    hashed_log = get_stacked_log_rows(log, layouts).select(
        *TABLE_AND_KEY, *LOG_ORDER, image_hash
    )
    scanned = OrderedGroups(hashed_log, TABLE_AND_KEY, LOG_ORDER).scan(
        hashed_log.distinct(),
        previous=NearestNonNull(F.when(is_change(), F.struct("op_code", "image"))),
        row_before=NearestNonNull(F.struct(*LOG_ORDER)),
        row_after=NearestNonNull(F.struct(*LOG_ORDER), backwards=True),
    )
    existed = has_op(INSERT, UPDATE, column="previous.op_code")
    has_after_image = F.expr(f"row_after <=> (start_lsn, seqval, {UPDATE})")
    has_before_image = F.expr(f"row_before <=> (start_lsn, seqval, {BEFORE_UPDATE})")
    checks = {
        "unknown_op": ~is_known_op(),
        "lone_before": has_op(BEFORE_UPDATE) & ~has_after_image,
        "lone_after": has_op(UPDATE) & ~has_before_image,
        "insert_of_live": has_op(INSERT) & existed,
        "change_of_deleted": has_op(DELETE, UPDATE) & ~existed,
        "image_gap": has_op(DELETE, BEFORE_UPDATE)
        & existed
        & F.expr("image != previous.image"),
    }
    finding = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return scanned.select(
        lsn_to_hex("start_lsn").alias("start_lsn"),
        "seqval",
        "op_code",
        finding.alias("finding"),
        *TABLE_AND_KEY,
    ).where("finding IS NOT NULL")


def transactions(log: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Summarize each transaction: commit time, tables, counts by operation and rows affected.

    Aggregating by key first, then by transaction, spreads a bulk delete across all tasks.
    """
    per_key = (
        distinct_changes(log, layouts, "row_key", "commit_time")
        .groupBy("start_lsn", *TABLE_AND_KEY)
        .agg(
            F.min("commit_time").alias("commit_time"),
            *(
                F.count_if(has_op(code)).alias(name)
                for name, code in OPERATION_COUNTS.items()
            ),
        )
    )
    names = sorted(layout.name for layout in layouts)
    table_exprs = [
        F.expr(f"if(bool_or(table_name = '{name}'), '{name}', NULL)") for name in names
    ]
    summary = per_key.groupBy("start_lsn").agg(
        F.min("commit_time").alias("commit_time"),
        F.concat_ws(",", *table_exprs).alias("table_names"),
        *(F.sum(name).alias(name) for name in OPERATION_COUNTS),
        F.count("*").alias("rows_touched"),
    )
    return summary.withColumn("start_lsn", lsn_to_hex("start_lsn"))


def top_changed_keys(log: DataFrame, layouts: Sequence[Layout], n: int) -> DataFrame:
    """Return each table's ``n`` most frequently changed keys and their share of its changes."""
    changes = distinct_changes(log, layouts, "row_key")
    per_key = changes.groupBy(*TABLE_AND_KEY).agg(
        F.count("*").alias("changes"),
        F.count_distinct("start_lsn").alias("transactions"),
    )
    totals = changes.groupBy("table_name").agg(F.count("*").alias("table_changes"))

    # Spark applies the rank limit within each task first, so only its top `n` keys are shuffled.
    window = Window.partitionBy("table_name").orderBy(F.desc("changes"), "row_key")
    top_keys = per_key.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= n
    )
    return top_keys.join(totals, "table_name").selectExpr(
        "table_name",
        "place",
        "row_key",
        "changes",
        "transactions",
        "changes / table_changes AS share",
    )


def capture_lag(log: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Compute approximate commit-to-capture lag percentiles per table and day, in milliseconds."""
    lags = distinct_changes(log, layouts, *LOG_TIMES).select(
        "table_name",
        F.expr("date(commit_time) AS commit_date"),
        millis_between(F.col("commit_time"), F.col("captured_at")).alias("lag"),
    )
    daily_stats = lags.groupBy("table_name", "commit_date").agg(
        F.count("*").alias("changes"),
        F.percentile_approx("lag", [0.5, 0.95, 0.99], 2000).alias("quantiles"),
        F.max("lag").alias("max_ms"),
    )
    return daily_stats.selectExpr(
        "table_name",
        "commit_date",
        "changes",
        "quantiles[0] AS p50_ms",
        "quantiles[1] AS p95_ms",
        "quantiles[2] AS p99_ms",
        "max_ms",
    )


def daily_key_sketches(log: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return the change count and a mergeable HLL sketch of changed keys per table and day."""
    changes = distinct_changes(log, layouts, "row_key", "commit_time")
    return changes.groupBy(
        "table_name", F.expr("date(commit_time) AS commit_date")
    ).agg(
        F.count("*").alias("changes"),
        F.hll_sketch_agg("row_key", DISTINCT_SKETCH_BITS).alias("keys"),
    )


def rolling_key_counts(
    daily_sketches: DataFrame, window_days: Mapping[str, int]
) -> DataFrame:
    """Merge daily sketches to estimate distinct changed keys over trailing windows of days."""
    window = Window.partitionBy("table_name").orderBy(F.unix_date("commit_date"))
    estimates = {
        name: F.hll_sketch_estimate(
            F.hll_union_agg("keys").over(window.rangeBetween(1 - days, 0))
        )
        for name, days in window_days.items()
    }
    return daily_sketches.withColumns(estimates).drop("keys")
