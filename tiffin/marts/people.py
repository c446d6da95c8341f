"""PII masking and identity resolution for customer contact data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.masking import (
    EMAIL_SEARCH_PATTERN,
    PHONE_SEARCH_PATTERN,
    mask_phone,
    token,
)
from tiffin.functions.parsing import ascii_lower
from tiffin.operators.components import connected_components
from tiffin.operators.joins import lookup
from tiffin.session import materialize

# An email or phone number used by more accounts than this is treated as a placeholder and excluded from matching.
MAX_ACCOUNTS_PER_CONTACT = 10


def mask_customers(customers: DataFrame, secret: str) -> DataFrame:
    """Drop customer names and replace contact details with masked values and joinable tokens."""
    email = ascii_lower("email")
    phone = F.col("phone")
    return customers.select(
        "customer_id",
        "segment_id",
        F.substring_index(email, "@", -1).alias("email_domain"),
        mask_phone(phone).alias("phone_masked"),
        token(email, "email", secret).alias("email_token"),
        token(phone, "phone", secret).alias("phone_token"),
    )


def mask_free_text(df: DataFrame, column: str) -> DataFrame:
    """Replace `column` with `masked_<column>`, redacting and counting email addresses and phone numbers."""
    without_emails = F.regexp_replace(column, EMAIL_SEARCH_PATTERN, "[EMAIL]")
    return df.withColumns(
        {
            f"masked_{column}": F.regexp_replace(
                without_emails, PHONE_SEARCH_PATTERN, "[PHONE]"
            ),
            "emails_masked": F.coalesce(
                F.regexp_count(column, F.lit(EMAIL_SEARCH_PATTERN)), F.lit(0)
            ),
            "phones_masked": F.coalesce(
                F.regexp_count(without_emails, F.lit(PHONE_SEARCH_PATTERN)), F.lit(0)
            ),
        }
    ).drop(column)


def identity_groups(
    clean_customers: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Group accounts transitively linked by a shared email or phone, using the lowest customer ID as the group ID."""
    contact = F.explode(F.array(ascii_lower("email"), "phone")).alias("contact")
    customer_contacts = materialize(
        clean_customers.select("customer_id", contact).distinct()
    )
    contact_stats = customer_contacts.groupBy("contact").agg(
        F.count("*").alias("sharers"), F.min("customer_id").alias("first")
    )
    shared_contacts = contact_stats.filter(F.col("sharers").between(2, max_accounts))
    # Linking each account to the contact's lowest customer ID connects them all without generating every pair.
    components = connected_components(
        lookup(customer_contacts, shared_contacts, "contact", "inner").select(
            "customer_id", "first"
        )
    )

    members = components.toDF("customer_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    all_customers = (
        customer_contacts.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
    )
    grouped = all_customers.withColumn(
        "group_id", F.coalesce("group_id", "customer_id")
    )
    return lookup(grouped, group_sizes, "group_id").fillna(1, ["group_size"])
