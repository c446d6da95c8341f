"""Look up the parent keys of orders and tickets to route each row to a fact table or an orphan table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.model.fields import FOLDER_HOUR, Source
from tiffin.model.registry import AGENTS, CUSTOMERS, DRIVERS, ORDER_PARENTS
from tiffin.model.tables import SEEN_ORDERS, dimension_table, member_table, versions
from tiffin.operators.facts import flag_orphan_orders, flag_orphan_tickets, loaded_at
from tiffin.operators.joins import lookup, lookup_as_of
from tiffin.operators.ordering import first_per_key
from tiffin.storage.warehouse import Snapshot


@dataclass(frozen=True)
class ParentDimensions:
    """Dimension lookups against a single warehouse snapshot."""

    snapshot: Snapshot

    def attach_key(
        self, df: DataFrame, source: Source, as_of: Column | None
    ) -> DataFrame:
        """Add the parent's surrogate key valid on the `as_of` date, or the current key if `as_of` is None."""
        join_keys = [*self.snapshot.scope, source.key]
        periods_df = self._periods(source, with_history=as_of is not None)
        if as_of is None:
            return lookup(
                df, periods_df.select(*join_keys, source.surrogate_key), join_keys
            )
        return lookup_as_of(
            df,
            periods_df.select(
                *join_keys, source.surrogate_key, "start_date", "end_date"
            ),
            join_keys,
            as_of,
        )

    def attach_first_date(
        self, df: DataFrame, source: Source, column_name: str
    ) -> DataFrame:
        """Add the date on which the parent was first inserted into the dimension."""
        join_keys = [*self.snapshot.scope, source.key]
        return lookup(
            df,
            self.snapshot.read(member_table(source)).select(
                *join_keys, F.col("inserted_on").alias(column_name)
            ),
            join_keys,
        )

    def _periods(self, source: Source, with_history: bool) -> DataFrame:
        """Return validity periods. Unversioned members use their natural key as the surrogate key and never expire."""
        if source.is_versioned:
            return (
                self.snapshot.read(*versions(source))
                if with_history
                else self.snapshot.read(member_table(source))
            )
        validity_columns = {
            "start_date": F.col("inserted_on"),
            "end_date": F.lit(None).cast("date"),
        }
        return self.snapshot.read(dimension_table(source)).withColumns(
            {source.surrogate_key: F.col(source.key), **validity_columns}
        )


def route_orders(
    orders_df: DataFrame, parents: ParentDimensions, as_of: Column | None = None
) -> DataFrame:
    """Add the surrogate keys and the orphan flags."""
    for source in ORDER_PARENTS:
        orders_df = parents.attach_key(orders_df, source, as_of)
    return flag_orphan_orders(orders_df)


def attach_order(tickets_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add the `region_id` and the arrival and load times of each ticket's loaded order.

    Orders are deduplicated, keeping the earliest, so the join never duplicates a ticket.
    """
    join_keys = [*snapshot.scope, "order_id"]
    orders_df = first_per_key(
        snapshot.matching(SEEN_ORDERS, tickets_df).filter("is_loaded"),
        join_keys,
        [FOLDER_HOUR],
    ).select(
        *join_keys,
        "region_id",
        F.col(FOLDER_HOUR).alias("order_folder_hour"),
        F.col("promoted_on").alias("order_promoted_on"),
        loaded_at().alias("order_loaded_at"),
    )
    return lookup(tickets_df, orders_df, join_keys)


def route_tickets(
    tickets_df: DataFrame,
    parents: ParentDimensions,
    order_is_loaded: Column,
    as_of: Column | None = None,
) -> DataFrame:
    """Add the surrogate keys and the orphan flags to tickets returned by `attach_order`."""
    for source in (AGENTS, CUSTOMERS, DRIVERS):
        tickets_df = parents.attach_key(tickets_df, source, as_of)
    return flag_orphan_tickets(tickets_df, order_is_loaded)
