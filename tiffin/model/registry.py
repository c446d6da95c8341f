"""Schemas for the sixteen sources. Validation, casting, the PII vault and the dimensions are derived from these."""

from tiffin.model.fields import (
    BATCH_DATE,
    FOLDER_HOUR,
    Field,
    Source,
    day,
    boolean_field,
    moment,
    money_field,
    number,
    decimal_field,
    text,
    whole,
)


def _daily_source(file_name: str, entity: str, *fields: Field) -> Source:
    return Source(file_name, entity, BATCH_DATE, fields)


def _hourly_source(file_name: str, entity: str, *fields: Field) -> Source:
    return Source(file_name, entity, FOLDER_HOUR, fields)


_AUDIT_TIMESTAMP_FIELDS = (
    moment("created_at", kept=False),
    text("updated_at", kept=False),
)

ORDERS = _hourly_source(
    "orders.json",
    "order",
    text("order_id", 50),
    whole("customer_id", parent="customers"),
    whole("restaurant_id", parent="restaurants"),
    whole("driver_id", parent="drivers"),
    whole("region_id", parent="regions"),
    money_field("order_amount", kept=False),
    money_field("delivery_fee", kept=False),
    money_field("discount_amount", kept=False),
    money_field("total_amount"),
    text("order_status", 50),
    text("payment_method", kept=False),
    moment("order_created_at"),
    moment("delivered_at"),
)

TICKETS = _hourly_source(
    "tickets.csv",
    "ticket",
    text("ticket_id", 50),
    text("order_id", 50, parent="orders"),
    whole("customer_id", parent="customers"),
    whole("driver_id", parent="drivers"),
    whole("restaurant_id", parent="restaurants"),
    whole("agent_id", parent="agents"),
    whole("reason_id", parent="reasons"),
    whole("priority_id", parent="priorities"),
    whole("channel_id", parent="channels"),
    text("status", 50),
    money_field("refund_amount"),
    moment("created_at"),
    moment("first_response_at"),
    moment("resolved_at"),
    moment("sla_first_due_at"),
    moment("sla_resolve_due_at"),
)

TICKET_EVENTS = _hourly_source(
    "ticket_events.json",
    "ticket_event",
    text("event_id"),
    text("ticket_id", parent="tickets"),
    whole("agent_id", parent="agents"),
    moment("event_ts"),
    text("old_status"),
    text("new_status"),
    text("notes", kept=False),
)

CUSTOMERS = _daily_source(
    "customers.csv",
    "customer",
    whole("customer_id"),
    text("full_name", 255, personal=True),
    text("email", 255, personal=True),
    text("phone", 50, personal=True),
    whole("region_id", parent="regions", kept=False),
    whole("segment_id", parent="segments", parent_enforced=True, tracked=True),
    day("signup_date"),
    text("gender", 20),
    *_AUDIT_TIMESTAMP_FIELDS,
)

DRIVERS = _daily_source(
    "drivers.csv",
    "driver",
    whole("driver_id"),
    text("driver_name", 255, personal=True),
    text("driver_phone", 50, personal=True),
    text("national_id", 50, personal=True),
    whole("region_id", parent="regions", kept=False),
    text("shift", 50, tracked=True),
    text("vehicle_type", 50, tracked=True),
    day("hire_date"),
    decimal_field("rating_avg", 3, 2, tracked=True),
    decimal_field("on_time_rate", 5, 4, tracked=True),
    decimal_field("cancel_rate", 5, 4, tracked=True),
    whole("completed_deliveries", required=False, kept=False),
    boolean_field("is_active", tracked=True),
    *_AUDIT_TIMESTAMP_FIELDS,
)

AGENTS = _daily_source(
    "agents.csv",
    "agent",
    whole("agent_id"),
    text("agent_name", 255, personal=True),
    text("agent_email", 255, personal=True),
    text("agent_phone", 50, personal=True),
    whole("team_id", parent="teams", parent_enforced=True, tracked=True),
    text("skill_level", 50, tracked=True),
    day("hire_date"),
    number("avg_handle_time_min", 8, 2, tracked=True),
    decimal_field("resolution_rate", 5, 4, tracked=True),
    decimal_field("csat_score", 3, 2, tracked=True),
    boolean_field("is_active", tracked=True),
    *_AUDIT_TIMESTAMP_FIELDS,
)

RESTAURANTS = _daily_source(
    "restaurants.json",
    "restaurant",
    whole("restaurant_id"),
    text("restaurant_name", 255),
    whole("region_id", parent="regions", kept=False),
    whole("category_id", parent="categories", parent_enforced=True),
    text("price_tier", 50),
    decimal_field("rating_avg", 3, 2),
    number("prep_time_avg_min", 5, 2),
    boolean_field("is_active"),
    *_AUDIT_TIMESTAMP_FIELDS,
)

REGIONS = _daily_source(
    "regions.csv",
    "region",
    whole("region_id"),
    text("region_name", 100),
    whole("city_id", parent="cities"),
    decimal_field("delivery_base_fee", 8, 2),
)

REASONS = _daily_source(
    "reasons.csv",
    "reason",
    whole("reason_id"),
    text("reason_name", 255),
    whole("reason_category_id", parent="reason_categories"),
    whole("severity_level"),
    decimal_field("typical_refund_pct", 5, 2),
)

CITIES = _daily_source(
    "cities.json",
    "city",
    whole("city_id"),
    text("city_name", 100),
    text("country", 100),
    text("timezone", 100),
)

SEGMENTS = _daily_source(
    "segments.csv",
    "segment",
    whole("segment_id"),
    text("segment_name", 100),
    decimal_field("discount_pct", 5, 2),
    boolean_field("priority_support"),
)

PRIORITIES = _daily_source(
    "priorities.csv",
    "priority",
    whole("priority_id"),
    text("priority_name", 100),
    text("priority_code", 50),
    whole("sla_first_response_min"),
    whole("sla_resolution_min"),
)

CATEGORIES = _daily_source(
    "categories.csv", "category", whole("category_id"), text("category_name", 100)
)
TEAMS = _daily_source("teams.csv", "team", whole("team_id"), text("team_name", 100))
CHANNELS = _daily_source(
    "channels.csv", "channel", whole("channel_id"), text("channel_name", 100)
)
REASON_CATEGORIES = _daily_source(
    "reason_categories.csv",
    "reason_category",
    whole("reason_category_id"),
    text("category_name", 100),
)

HOURLY_SOURCES = (ORDERS, TICKETS, TICKET_EVENTS)
VERSIONED_SOURCES = (CUSTOMERS, DRIVERS, AGENTS)
ENTITIES = (*VERSIONED_SOURCES, RESTAURANTS)
CODE_LISTS = (
    CITIES,
    SEGMENTS,
    CATEGORIES,
    TEAMS,
    REASON_CATEGORIES,
    PRIORITIES,
    CHANNELS,
)
LOOKUPS = (REGIONS, REASONS, *CODE_LISTS)
SNAPSHOTS = (*LOOKUPS, *ENTITIES)
SOURCES = (*SNAPSHOTS, *HOURLY_SOURCES)

ORDER_PARENTS = (CUSTOMERS, RESTAURANTS, DRIVERS)
# Default sources for the daily job.
DAILY_SOURCES = (
    SEGMENTS,
    CATEGORIES,
    TEAMS,
    REGIONS,
    CITIES,
    RESTAURANTS,
    REASONS,
    PRIORITIES,
    *VERSIONED_SOURCES,
)
# Sources that remote sites deliver as files.
SITE_DAILY_SOURCES = (*ENTITIES, REGIONS, REASONS)
SITE_SOURCES = (*SITE_DAILY_SOURCES, *HOURLY_SOURCES)

_SOURCES_BY_NAME = {source.name: source for source in SOURCES}


def get_source(name: str) -> Source:
    if name not in _SOURCES_BY_NAME:
        raise LookupError(f"Schema not found: {name}")
    return _SOURCES_BY_NAME[name]
