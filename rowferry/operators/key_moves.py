"""Track primary key changes so that stale references can be corrected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.lsn import lsn_to_hex
from rowferry.layouts import Layout
from rowferry.operators.changes import DELETE, INSERT, has_op, get_stacked_log_rows
from rowferry.operators.joins import skew_join
from rowferry.operators.ordered import NearestNonNull, OrderedGroups
from rowferry.sources.files import materialize


def key_moves(log: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Find primary key changes, logged as a delete and an insert at the same log position."""
    changes = get_stacked_log_rows(log, layouts).where(has_op(DELETE, INSERT))
    key_pairs = changes.groupBy("start_lsn", "seqval", "table_name").agg(
        F.max(F.when(has_op(DELETE), F.col("row_key"))).alias("old_key"),
        F.max(F.when(has_op(INSERT), F.col("row_key"))).alias("new_key"),
    )
    return key_pairs.where("old_key != new_key")


def resolve_key_moves(moves: DataFrame) -> DataFrame:
    """Add ``final_key``, the row's key after all later moves, and the number of ``hops`` to it.

    Uses pointer jumping: in each iteration a move inherits its successor's result. This doubles
    the distance covered, so a chain of n moves takes about log2(n) iterations.
    """
    chains = materialize(
        _link_next_moves(materialize(moves, "key-moves")), "key-chains"
    )
    while not (unresolved := chains.where("next IS NOT NULL")).isEmpty():
        successors = chains.select(
            F.struct("start_lsn", "seqval").alias("next"),
            F.struct("final_key", "hops", "next").alias("ahead"),
        )
        advanced = skew_join(unresolved, successors, ["next"], "inner").selectExpr(
            *moves.columns, "ahead.final_key", "hops + ahead.hops AS hops", "ahead.next"
        )
        chains = materialize(
            chains.where("next IS NULL").unionByName(advanced), "key-chains"
        )
    return chains.drop("next").withColumn("start_lsn", lsn_to_hex("start_lsn"))


def _link_next_moves(moves: DataFrame) -> DataFrame:
    """Link each move to the ``next`` move whose ``old_key`` matches its ``new_key``."""
    exploded = moves.withColumn("key", F.explode(F.array("old_key", "new_key")))
    outgoing_position = F.when(F.expr("key = old_key"), F.struct("start_lsn", "seqval"))
    groups = OrderedGroups(exploded, ["table_name", "key"], ["start_lsn", "seqval"])
    linked = groups.scan(
        exploded, next=NearestNonNull(outgoing_position, backwards=True)
    )
    incoming = linked.where("key = new_key")
    return incoming.selectExpr(
        *moves.columns, "new_key AS final_key", "1 AS hops", "next"
    )
