"""Queries that keep PII out of analyst-facing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.jobs import erasure
from tiffin.jobs.daily import DailyJob
from tiffin.jobs.hourly import HourlyJob
from tiffin.jobs.staging import extract_pii_to_vault
from tiffin.marts import galaxy, people
from tiffin.model.fields import Source
from tiffin.model.registry import (
    AGENTS,
    CUSTOMERS,
    DRIVERS,
    ORDER_PARENTS,
    ORDERS,
    TICKET_EVENTS,
)
from tiffin.model.tables import VAULT
from tiffin.operators.frames import union_all
from tiffin.session import map_concurrently, materialize, make_scratch_path
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import Warehouse

SECRET_SETTING = "spark.tiffin.token.secret"

# Standardized names for each source's PII columns, in source column order.
_VAULT_COLUMNS = {
    CUSTOMERS: ("person_name", "email", "phone"),
    DRIVERS: ("person_name", "phone", "national_id"),
    AGENTS: ("person_name", "email", "phone"),
}


def load_pii_vault(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store each person's PII once in the vault, and stage the rows without their PII columns."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)

    def load_source_pii(source: Source) -> DataFrame:
        vault_df = extract_pii_to_vault(warehouse, source, raw.clean(source))
        renamed_df = vault_df.toDF(
            "pii_sk", "person_id", *_VAULT_COLUMNS[source], "stored_on"
        )
        return renamed_df.withColumn("source", F.lit(source.name))

    return union_all(
        map_concurrently(spark, load_source_pii, list(_VAULT_COLUMNS))
    ).select(
        "source",
        "person_id",
        "pii_sk",
        "person_name",
        "email",
        "phone",
        "national_id",
        "stored_on",
    )


def vault_contact_list(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    vault_dir: str | None = None,
) -> DataFrame:
    """Load the warehouse with a separate vault location, then read late-delivery contacts back from storage.

    A new warehouse stores its vault in `vault_dir`, which defaults to the sibling directory `<root>-vault`.
    """
    raw = RawTables(spark, data_dir)
    root = (root or make_scratch_path(spark, "warehouse")).rstrip("/")
    warehouse = Warehouse(spark, root)
    if vault_dir or not warehouse.snapshot().version:
        warehouse = Warehouse(
            spark, root, locations={VAULT: vault_dir or f"{root}-vault"}
        )
    DailyJob(warehouse, raw, ORDER_PARENTS).run()
    HourlyJob(warehouse).load(raw.delivery([ORDERS]))
    return galaxy.late_delivery_contacts(Warehouse(spark, root).snapshot())


def purge_departed_pii(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    absent_days: int = erasure.ABSENT_DAYS,
) -> DataFrame:
    """Erase people no longer in the snapshots from the vault and quarantine, and report every person's status."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    sources = list(_VAULT_COLUMNS)
    DailyJob(warehouse, raw, sources).run()
    people_df = materialize(
        union_all(
            erasure.detect_departures(raw.rows(source), source, absent_days)
            for source in sources
        )
    )
    erasure.erase_people(warehouse, people_df.filter("departed"), sources)
    return erasure.build_erasure_report(warehouse.snapshot(), people_df, sources)


def mask_customer_pii(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Return customers with names removed and contact data replaced by deterministic tokens.

    Tokens are derived from `secret`, falling back to the session's SECRET_SETTING. There is no default,
    because anyone who knows the secret can recover a phone number by brute force.
    """
    secret = secret or spark.conf.get(SECRET_SETTING, None)
    if not secret:
        raise ValueError(f"Pass a secret for the tokens, or set {SECRET_SETTING}")
    return people.mask_customers(RawTables(spark, data_dir).latest(CUSTOMERS), secret)


def mask_ticket_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact email addresses and phone numbers from the notes of all ticket events."""
    events_df = RawTables(spark, data_dir).rows(TICKET_EVENTS)
    return people.mask_free_text(
        events_df.select("seq_no", "event_id", "notes"), "notes"
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts into connected components linked by shared emails or phone numbers."""
    return people.identity_groups(RawTables(spark, data_dir).clean(CUSTOMERS))
