"""Retry orphan orders and tickets after new dimension snapshots are loaded."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import (
    batch_time,
    date_array,
    effective_batch_date,
    timestamp_literal,
    utc_now,
)
from tiffin.jobs.routing import (
    ParentDimensions,
    attach_order,
    route_orders,
    route_tickets,
)
from tiffin.model.fields import FOLDER_HOUR, Source
from tiffin.model.registry import AGENTS, ORDER_PARENTS, ORDERS, TICKETS
from tiffin.model.tables import FACT_TABLES, ORPHAN_TABLES, SEEN_ORDERS
from tiffin.operators.facts import is_orphan
from tiffin.operators.frames import union_all
from tiffin.session import materialize
from tiffin.storage.warehouse import TableChange, Snapshot, Warehouse


def build_promotion_changes(
    snapshot: Snapshot, source: Source, routed_df: DataFrame, *skipped_dfs: DataFrame
) -> list[TableChange]:
    """Return the changes that move a snapshot's re-routed orphans to the fact table if their parents now exist."""
    promoted_df = routed_df.filter(~is_orphan()).withColumn(
        "row_timestamp", timestamp_literal(utc_now())
    )
    remaining_df = union_all([routed_df.filter(is_orphan()), *skipped_dfs])
    changes = [
        TableChange(FACT_TABLES[source], promoted_df),
        snapshot.replacing(ORPHAN_TABLES[source], remaining_df),
    ]
    if source == ORDERS:
        changes.append(
            TableChange(SEEN_ORDERS, promoted_df.withColumn("is_loaded", F.lit(True)))
        )
    return changes


@dataclass(frozen=True)
class OrphanRetry:
    """Runs the orphan retries for one or more daily batches in a single pass.

    An orphan is promoted by the earliest batch in which all its parents exist, and gets the surrogate
    keys as of that date, as if a retry had run after each batch. Unresolved rows stay in the orphan table
    with updated flags. Promoted rows move from the orphan table to the fact table atomically, so an
    interruption cannot lose or duplicate rows.

    Attributes:
        batch_dates: The dates of the batches, all of which are already loaded into the dimensions.
        replay: Whether history is being replayed, in which case a batch only sees earlier folders.
    """

    warehouse: Warehouse
    batch_dates: Sequence[date]
    replay: bool = False

    def run(self) -> None:
        """Retry orders before tickets, because tickets depend on them."""
        self.retry(ORDERS)
        self.retry(TICKETS)

    def retry(self, source: Source) -> None:
        """Move orphan orders or tickets whose parents now exist to the fact table."""
        snapshot = self.warehouse.snapshot()
        orphan_table = ORPHAN_TABLES[source]
        if not self.batch_dates or snapshot.is_empty(orphan_table):
            return
        orphans_df = snapshot.read(orphan_table)
        is_due = (
            F.col(FOLDER_HOUR) < batch_time(self._last_batch)
            if self.replay
            else F.lit(True)
        )
        route = self._route_orders if source == ORDERS else self._route_tickets
        routed_df = materialize(route(orphans_df.filter(is_due), snapshot))
        self.warehouse.publish(
            *build_promotion_changes(
                snapshot, source, routed_df, orphans_df.filter(~is_due)
            )
        )

    @property
    def _last_batch(self) -> Column:
        return F.lit(max(self.batch_dates))

    @property
    def _uses_current_keys(self) -> bool:
        """Whether this is a single live batch, which has one possible promotion date and needs no dimension history."""
        return len(self.batch_dates) == 1 and not self.replay

    def _first_batch_from(self, ready_date: Column) -> Column:
        """Return the first batch date on or after `ready_date`, or else the last, as of which the row stays an orphan."""
        eligible_dates = F.filter(
            date_array(self.batch_dates), lambda batch_date: batch_date >= ready_date
        )
        return F.coalesce(F.array_min(eligible_dates), self._last_batch)

    def _route_orders(self, orders_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        parents = ParentDimensions(snapshot)
        if self._uses_current_keys:
            return route_orders(
                orders_df.withColumn("promoted_on", self._last_batch), parents
            )
        first_date_columns = {
            source: f"_{source.entity}_from" for source in ORDER_PARENTS
        }
        for source, column_name in first_date_columns.items():
            orders_df = parents.attach_first_date(orders_df, source, column_name)
        orders_df = orders_df.withColumn(
            "promoted_on",
            self._first_batch_from(F.greatest(*first_date_columns.values())),
        )
        return route_orders(orders_df, parents, as_of=F.col("promoted_on"))

    def _route_tickets(self, tickets_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        parents = ParentDimensions(snapshot)
        tickets_df = attach_order(tickets_df, snapshot)
        has_order = F.isnotnull("order_loaded_at")
        if self._uses_current_keys:
            return route_tickets(
                tickets_df.withColumn("promoted_on", self._last_batch),
                parents,
                has_order,
            )

        order_ready_date = F.col("order_promoted_on")
        if self.replay:
            order_ready_date = F.coalesce(
                order_ready_date,
                F.date_add(effective_batch_date("order_folder_hour"), 1),
            )
        tickets_df = parents.attach_first_date(tickets_df, AGENTS, "_agent_from")
        tickets_df = tickets_df.withColumn(
            "promoted_on",
            self._first_batch_from(F.greatest("_agent_from", order_ready_date)),
        )
        is_order_ready = F.coalesce(
            order_ready_date <= F.col("promoted_on"), F.lit(True)
        )
        return route_tickets(
            tickets_df, parents, has_order & is_order_ready, as_of=F.col("promoted_on")
        )
