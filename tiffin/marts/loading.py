"""Load outcomes for incoming orders and tickets, and the reasons rows are blocked from the warehouse.

These reports use only the source rows, so they can be reconciled against what the jobs stored.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.measures import sum_counts, sum_money, safe_divide
from tiffin.functions.times import date_array, effective_batch_date, as_date
from tiffin.model.fields import BATCH_DATE, FOLDER_HOUR, Source
from tiffin.model.registry import ORDER_PARENTS, ORDERS
from tiffin.operators.casting import to_stored_types
from tiffin.operators.frames import union_all
from tiffin.operators.joins import lookup
from tiffin.operators.validation import filter_clean_rows

ParentHistories = Mapping[Source, DataFrame]


def _run_date() -> Column:
    return as_date(FOLDER_HOUR).alias("run_date")


def _with_parents(orders: DataFrame, histories: ParentHistories) -> DataFrame:
    """Add each parent's `key_history` as a struct named after its entity, plus an `unknown_parents` count."""
    for source in ORDER_PARENTS:
        history = F.struct("known_from", "last_seen").alias(source.entity)
        orders = lookup(
            orders, histories[source].select(source.key, history), source.key
        )
    unknown_count = sum(
        _parent_known_from(source).isNull().cast("int") for source in ORDER_PARENTS
    )
    return orders.withColumn("unknown_parents", unknown_count)


def _parent_known_from(source: Source) -> Column:
    return F.col(source.entity)["known_from"]


def daily_summary(
    files: DataFrame,
    orders: DataFrame,
    tickets: DataFrame,
    histories: ParentHistories,
    known_agents: DataFrame,
) -> DataFrame:
    """Return daily counts of files, valid and quarantined rows, and rows loadable once all input has arrived."""
    loadable_orders = _with_parents(orders, histories).filter(
        F.col("unknown_parents") == 0
    )
    tickets_with_known_agent = lookup(tickets, known_agents, "agent_id", "left_semi")
    candidates = union_all(
        [
            loadable_orders.select(
                "order_id",
                _run_date(),
                F.lit(1).alias("count"),
                F.lit(True).alias("is_order"),
            ),
            tickets_with_known_agent.groupBy("order_id", _run_date()).count(),
        ]
    )
    # Tickets are pre-aggregated by order and date, which keeps each window partition small.
    flagged = candidates.withColumn(
        "loads", F.bool_or("is_order").over(Window.partitionBy("order_id"))
    )
    counts = union_all(
        [files.select(_run_date(), "rows_in", "rows_clean"), flagged.filter("loads")]
    )
    daily = counts.groupBy("run_date").agg(
        F.count("rows_in").alias("files"),
        F.sum("rows_in").alias("rows_in"),
        F.sum("rows_clean").alias("rows_valid"),
        (F.sum("rows_in") - F.sum("rows_clean")).alias("rows_quarantined"),
        sum_counts("count").alias("rows_loaded"),
    )
    return daily.withColumns(
        {
            "acceptance_pct": safe_divide(F.col("rows_valid") * 100, "rows_in"),
            "loaded_pct": safe_divide(F.col("rows_loaded") * 100, "rows_in"),
        }
    )


def order_reconciliation(df: DataFrame, histories: ParentHistories) -> DataFrame:
    """Reconcile daily order row counts and amounts by disposition: `rejected`, `repeated`, `parked` or `loaded`.

    Uses double-entry accounting: every row is first posted as rejected, then each clean row is transferred
    to its actual disposition, so the four totals always sum to the input.
    """
    first_folder = F.min(FOLDER_HOUR).over(Window.partitionBy(ORDERS.key))
    clean_df = filter_clean_rows(df, ORDERS).withColumn(
        "is_repeat", F.col(FOLDER_HOUR) > first_folder
    )
    status = (
        F.when(F.col("is_repeat"), "repeated")
        .when(F.col("unknown_parents") > 0, "parked")
        .otherwise("loaded")
    )

    def post_entries(orders: DataFrame, *entries: tuple[Column, int]) -> DataFrame:
        postings = (
            F.struct(account.alias("disposition"), F.lit(sign).alias("sign"))
            for account, sign in entries
        )
        return orders.select(_run_date(), "total_amount", F.inline(F.array(*postings)))

    rejected, sign = F.lit("rejected"), F.col("sign")
    opening_entries = post_entries(to_stored_types(df, ORDERS), (rejected, 1))
    transfer_entries = post_entries(
        _with_parents(clean_df, histories), (rejected, -1), (status, 1)
    )
    by_disposition = opening_entries.union(transfer_entries).groupBy(
        "run_date", "disposition"
    )
    balances = by_disposition.agg(
        F.sum(sign).alias("row_count"),
        sum_money(sign * F.col("total_amount")).alias("amount"),
        sum_counts(F.when(F.isnull("total_amount"), sign)).alias("rows_without_amount"),
    ).filter(F.col("row_count") > 0)
    daily_row_count = F.sum("row_count").over(Window.partitionBy("run_date"))
    return balances.withColumn("row_share", safe_divide("row_count", daily_row_count))


def orphan_backlog(
    orders: DataFrame, histories: ParentHistories, batch_dates: Sequence[date]
) -> DataFrame:
    """Count the orphan orders pending before each batch, promoted by it and remaining after it."""
    ready_on = F.when(
        F.col("unknown_parents") == 0,
        F.greatest(*map(_parent_known_from, ORDER_PARENTS)),
    )
    cohorts = _with_parents(orders, histories).groupBy(
        effective_batch_date(FOLDER_HOUR).alias("arrived_under"),
        ready_on.alias("ready_on"),
    )
    cohorts = cohorts.agg(
        F.count("*").alias("orders"),
        sum_money("total_amount").alias("amount"),
        F.min(FOLDER_HOUR).alias("oldest"),
    )

    def is_pending_at(batch_date: Column) -> Column:
        return (batch_date > F.col("arrived_under")) & (
            batch_date <= F.coalesce("ready_on", batch_date)
        )

    batch_array = date_array(batch_dates)
    pending = cohorts.withColumn(
        BATCH_DATE, F.explode(F.filter(batch_array, is_pending_at))
    )
    date_spine = orders.sparkSession.range(1, numPartitions=1).select(
        F.explode(batch_array).alias(BATCH_DATE)
    )
    is_still_orphan = ~F.col("ready_on").eqNullSafe(F.col(BATCH_DATE))
    return (
        union_all([pending, date_spine])
        .groupBy(BATCH_DATE)
        .agg(
            sum_counts("orders").alias("parked_before"),
            sum_counts(F.when(~is_still_orphan, F.col("orders"))).alias("promoted"),
            sum_counts(F.when(is_still_orphan, F.col("orders"))).alias("remaining"),
            sum_money(F.when(is_still_orphan, F.col("amount"))).alias(
                "remaining_amount"
            ),
            F.min(F.when(is_still_orphan, F.col("oldest"))).alias("oldest_remaining"),
        )
    )


def blocking_parents(orders: DataFrame, histories: ParentHistories) -> DataFrame:
    """Return customers, restaurants and drivers that never had a clean row, with totals for the orders they block."""
    parents = [
        F.struct(
            F.lit(source.name).alias("parent_source"),
            F.col(source.key).alias("parent_id"),
            F.when(F.isnull(source.entity), "never_sent")
            .when(_parent_known_from(source).isNull(), "always_rejected")
            .alias("cause"),
        )
        for source in ORDER_PARENTS
    ]
    blocked_orders = _with_parents(orders, histories).filter(
        F.col("unknown_parents") > 0
    )
    unpivoted = blocked_orders.select(
        FOLDER_HOUR, "total_amount", "unknown_parents", F.inline(F.array(*parents))
    )
    return (
        unpivoted.filter(F.isnotnull("cause"))
        .groupBy("parent_source", "parent_id", "cause")
        .agg(
            F.count("*").alias("blocked_orders"),
            sum_money("total_amount").alias("blocked_amount"),
            F.count_if(F.col("unknown_parents") == 1).alias("sole_blocker_orders"),
            F.min(FOLDER_HOUR).alias("first_folder"),
        )
    )
