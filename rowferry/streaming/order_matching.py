"""Join order line inserts to order inserts across two change streams.

A stream-stream outer join emits an unmatched line only after the watermark has passed, and drops
the order if it arrives later. This job writes unmatched lines immediately and updates them when
their order arrives.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.functions.lsn import lsn_to_hex
from rowferry.functions.numbers import floor_div
from rowferry.functions.times import EPOCH, millis_between, timestamp_literal
from rowferry.operators.changes import INSERT, has_op, get_table_log_rows
from rowferry.operators.joins import broadcast_if_small, skew_join
from rowferry.operators.stacking import union_all
from rowferry.sales import ORDER_ITEMS, ORDERS
from rowferry.sources.warehouse import Warehouse

_LINE_COLUMNS = (
    "line_lsn",
    "line_seqval",
    "order_item_id",
    "order_id",
    "line_time",
    "slot",
)
_ORDER_COLUMNS = (
    "order_lsn",
    "order_seqval",
    "order_id",
    "customer_id",
    "order_time",
    "slot",
)

_ORDERS_SCHEMA = (
    "order_lsn string, order_seqval bigint, order_id bigint, customer_id bigint, "
    "order_time timestamp_ntz, slot bigint"
)
_MATCHES_SCHEMA = (
    "line_lsn string, line_seqval bigint, order_lsn string, order_seqval bigint, "
    "order_item_id bigint, order_id bigint, customer_id bigint, "
    "line_time timestamp_ntz, slot bigint"
)


class OrderLineMatcher:
    """Join each line insert to its order's inserts committed at most ``max_delay`` earlier.

    Commit times are bucketed into slots of that length. An order can only match lines in its own
    slot or the next, so the join keys are order ID and slot, and a batch reads only the stored rows
    in its slots.
    """

    def __init__(self, warehouse: Warehouse, max_delay: timedelta = timedelta(hours=1)):
        self._patience = max_delay
        self._staging = warehouse.table("staging", "lines_to_match")
        self._orders = warehouse.table("state", "order_inserts")
        self._matches = warehouse.table("derived", "order_line_matches")
        self._orders.create(StructType.fromDDL(_ORDERS_SCHEMA))
        self._matches.create(StructType.fromDDL(_MATCHES_SCHEMA))

    def inserts(self, order_log: DataFrame, line_log: DataFrame) -> DataFrame:
        """Union the inserts from both streams into a single input stream for :meth:`absorb`."""
        orders = get_table_log_rows(order_log, ORDERS).where(has_op(INSERT))
        lines = get_table_log_rows(line_log, ORDER_ITEMS).where(has_op(INSERT))
        slot = self._slot()
        order_slots = F.explode(F.array(slot, slot + 1))
        return union_all(
            [
                _with_prefixed_columns(orders, "order", order_slots).select(
                    *_ORDER_COLUMNS
                ),
                _with_prefixed_columns(lines, "line", slot).select(*_LINE_COLUMNS),
            ]
        )

    def absorb(self, batch: DataFrame, batch_name: str) -> None:
        try:
            self._match(batch.persist())
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        return self._matches.read().drop("line_time", "slot")

    def _match(self, batch: DataFrame) -> None:
        slots = [str(slot) for (slot,) in batch.select("slot").distinct().collect()]
        if not slots:
            return
        slot_filter = f"slot IN ({', '.join(slots)})"
        join_keys = ["order_id", "slot"]
        new_orders = (
            batch.where("order_lsn IS NOT NULL").select(*_ORDER_COLUMNS).distinct()
        )
        new_lines = batch.where("line_lsn IS NOT NULL").select(*_LINE_COLUMNS)
        order_count = self._orders.append(new_orders)

        existing_lines = self._matches.read().where(slot_filter).select(*_LINE_COLUMNS)
        order_keys = new_orders.select(join_keys).distinct()
        affected_lines = skew_join(
            existing_lines, order_keys, join_keys, "left_semi", right_size=order_count
        )
        line_count = self._staging.replace(
            new_lines.unionByName(affected_lines).distinct()
        )
        lines = self._staging.read()

        orders = self._orders.read().where(slot_filter).distinct()
        in_window = (F.col("line_time") - F.col("order_time")).between(
            timedelta(0), self._patience
        )
        matches = skew_join(lines, orders, join_keys, "left", condition=in_window).drop(
            "order_time"
        )
        line_keys = broadcast_if_small(
            lines.select("line_lsn", "line_seqval"), line_count
        )
        self._matches.rewrite(
            lambda df: df.where(slot_filter).join(
                line_keys, line_keys.columns, "left_semi"
            ),
            lambda df: df.join(line_keys, line_keys.columns, "left_anti").unionByName(
                matches
            ),
        )

    def _slot(self) -> Column:
        epoch_millis = millis_between(timestamp_literal(EPOCH), F.col("commit_time"))
        return floor_div(epoch_millis, self._patience // timedelta(milliseconds=1))


def _with_prefixed_columns(inserts: DataFrame, prefix: str, slot: Column) -> DataFrame:
    return inserts.select(
        "*",
        lsn_to_hex("start_lsn").alias(f"{prefix}_lsn"),
        F.col("seqval").alias(f"{prefix}_seqval"),
        F.col("commit_time").alias(f"{prefix}_time"),
        slot.alias("slot"),
    )
