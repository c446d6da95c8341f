"""Revenue reports built from accepted orders. Dimensions must have one row per key unless noted otherwise."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.measures import (
    CANCELLED,
    MONEY_TOTAL_TYPE,
    REFUNDED,
    sum_money,
    order_date,
    safe_divide,
)
from tiffin.functions.times import start_of_week
from tiffin.operators.frames import repeat_rows
from tiffin.operators.joins import lookup, lookup_as_of
from tiffin.operators.ordering import top_n_per_key
from tiffin.operators.scd import build_validity_periods
from tiffin.session import materialize

TOP_RESTAURANTS = 10


def _sales_aggregates() -> list[Column]:
    return [F.count("*").alias("orders"), sum_money("total_amount").alias("revenue")]


def _sales_rollup_aggregates() -> list[Column]:
    return [F.sum("orders").alias("orders"), sum_money("revenue").alias("revenue")]


def _grain(grain_by_mask: dict[int, str]) -> Column:
    """Map the `grouping_id` bitmask to the name of its aggregation level."""
    return F.coalesce(
        *(F.when(F.grouping_id() == mask, name) for mask, name in grain_by_mask.items())
    ).alias("grain")


def by_city_region_day(orders: DataFrame, regions: DataFrame) -> DataFrame:
    """Return revenue and exact distinct customer counts per region and day, rolled up to region, city and total."""
    customer_sales = orders.groupBy(
        "region_id", order_date().alias("order_date"), "customer_id"
    ).agg(*_sales_aggregates())
    with_city = lookup(
        customer_sales, regions.select("region_id", "city_id"), "region_id"
    )
    group_cols = ["city_id", "region_id", "order_date"]
    rolled_up = with_city.rollup(*group_cols).agg(
        _grain({0b000: "day", 0b001: "region", 0b011: "city", 0b111: "total"}),
        *_sales_rollup_aggregates(),
        F.count_distinct("customer_id").alias("customers"),
    )
    avg_order_value = safe_divide("revenue", "orders").alias("avg_order_value")
    return rolled_up.select(
        "grain", *group_cols, "orders", "revenue", "customers", avg_order_value
    )


def by_segment_category(
    orders: DataFrame, clean_customers: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Return revenue by customer segment at order time and restaurant category, with subtotals and a grand total."""
    segment_history = build_validity_periods(
        clean_customers, "customer_id", segment_id=F.col("segment_id")
    )
    enriched = lookup_as_of(orders, segment_history, "customer_id", order_date())
    enriched = lookup(
        enriched, restaurants.select("restaurant_id", "category_id"), "restaurant_id"
    )
    group_cols = ["segment_id", "category_id"]
    sales = materialize(
        enriched.groupBy(*group_cols).agg(
            *_sales_aggregates(), sum_money("discount_amount").alias("discounts")
        )
    )
    cubed = sales.cube(*group_cols).agg(
        _grain({0b00: "both", 0b01: "segment", 0b10: "category", 0b11: "total"}),
        *_sales_rollup_aggregates(),
        sum_money("discounts").alias("discounts"),
    )
    share = safe_divide("revenue", sales.agg(F.sum("revenue")).scalar()).alias(
        "revenue_share"
    )
    return cubed.select("grain", *group_cols, "orders", "revenue", "discounts", share)


def top_restaurants(
    orders: DataFrame,
    regions: DataFrame,
    restaurants: DataFrame,
    top_n: int = TOP_RESTAURANTS,
) -> DataFrame:
    """Return the top known restaurants by revenue for each city and week, with their revenue share."""
    market_keys = ["city_id", "week_start"]
    week_start = start_of_week("order_created_at").alias("week_start")
    sales = orders.groupBy("region_id", week_start, "restaurant_id").agg(
        *_sales_aggregates()
    )
    sales = lookup(sales, regions.select("region_id", "city_id"), "region_id", "inner")
    sales = sales.groupBy(*market_keys, "restaurant_id").agg(
        *_sales_rollup_aggregates()
    )
    names = restaurants.select("restaurant_id", "restaurant_name")
    sales = materialize(lookup(sales, names, "restaurant_id", "inner"))

    top_ranked = top_n_per_key(
        sales, market_keys, [F.desc("revenue"), "restaurant_id"], top_n, "revenue_rank"
    )
    totals = sales.groupBy(*market_keys).agg(F.sum("revenue").alias("market_revenue"))
    share = safe_divide("revenue", "market_revenue").alias("revenue_share")
    return top_ranked.join(totals, market_keys).select(
        *market_keys, "revenue_rank", *names.columns, "orders", "revenue", share
    )


def trend_by_region(orders: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per region with running total, 7-day moving average and week-over-week change."""
    daily = materialize(
        orders.groupBy("region_id", order_date().alias("order_date")).agg(
            *_sales_aggregates()
        )
    )
    min_date, max_date = (
        F.lit(day).cast("date")
        for day in daily.agg(F.min("order_date"), F.max("order_date")).first()
    )
    date_spine = repeat_rows(
        daily.select("region_id").distinct(),
        F.datediff(max_date, min_date) + 1,
        "offset",
    )
    date_spine = date_spine.select(
        "region_id",
        F.date_add(min_date, F.col("offset").cast("int")).alias("order_date"),
    )
    series = date_spine.join(daily, date_spine.columns, "left").fillna(0, ["revenue"])

    region_window = Window.partitionBy("region_id").orderBy("order_date")
    rolling_window = region_window.rowsBetween(-6, Window.currentRow)
    return series.select(
        *date_spine.columns,
        "revenue",
        F.sum("revenue")
        .over(region_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("running_revenue"),
        safe_divide(
            F.sum("revenue").over(rolling_window), F.count("*").over(rolling_window)
        ).alias("avg_7d"),
        (safe_divide("revenue", F.lag("revenue", 7).over(region_window)) - 1).alias(
            "week_change"
        ),
    )


def repeat_cohorts(orders: DataFrame) -> DataFrame:
    """Return daily retention and revenue for customer cohorts defined by first order date."""
    customer_sales = orders.groupBy("customer_id", order_date().alias("day")).agg(
        *_sales_aggregates()
    )
    customer_sales = customer_sales.withColumn(
        "cohort_date", F.min("day").over(Window.partitionBy("customer_id"))
    )
    activity = customer_sales.groupBy(
        "cohort_date", F.datediff("day", "cohort_date").alias("day_offset")
    ).agg(F.count("*").alias("active_customers"), *_sales_rollup_aggregates())
    # Every customer in a cohort is active on day 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_date"))
    return activity.select(
        "cohort_date",
        "day_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "orders",
        "revenue",
        safe_divide("active_customers", cohort_size).alias("retention"),
    )


def cancellations(orders: DataFrame) -> DataFrame:
    """Summarize cancellations and refunds per restaurant. Requires orders accepted under the relaxed rules."""
    status = F.col("order_status")
    totals = orders.groupBy("restaurant_id").agg(
        F.count("*").alias("orders"),
        F.count_if(status == CANCELLED).alias("cancelled"),
        F.count_if(status == REFUNDED).alias("refunded"),
        sum_money(
            F.when(status.isin(CANCELLED, REFUNDED), F.col("total_amount"))
        ).alias("lost_revenue"),
    )
    return totals.withColumn("cancel_rate", safe_divide("cancelled", "orders"))
