"""Business rules and null exemptions. Each is matched by column name and applies to every source with that column."""

import tomllib
from collections.abc import Callable
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import Column

from tiffin.functions.measures import CANCELLED, DELIVERY_SLA_MINUTES, OPEN, REFUNDED
from tiffin.functions.parsing import is_full_match

# Required formats for contact data. Agent phone numbers may be missing their leading zero.
EMAIL_PATTERN = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+"
PHONE_PATTERN = r"0(10|11|12|15)[0-9]{8}"
AGENT_PHONE_PATTERN = r"0?(10|11|12|15)[0-9]{8}"


@dataclass(frozen=True)
class Rule:
    """A validation rule for a single value. Failures are reported as `name:column`, followed by `detail`.

    `is_broken` receives the parsed value: a double for numbers, a timestamp for times, or null if
    parsing failed. A null result counts as a pass.
    """

    name: str
    columns: tuple[str, ...]
    is_broken: Callable[[Column], Column]
    detail: str = ""


@dataclass(frozen=True)
class NullExemption:
    """Allows a required column to be null when `status_column` is one of `statuses`."""

    column: str
    status_column: str
    statuses: tuple[str, ...]


def must_match(name: str, columns: tuple[str, ...], pattern: str) -> Rule:
    """Build a rule that requires the entire value to match a regular expression."""
    return Rule(name, columns, lambda value: ~is_full_match(value, pattern))


def must_be_between(
    name: str, columns: tuple[str, ...], low: float, high: float
) -> Rule:
    """Build a rule that requires the unrounded value to be between `low` and `high`, inclusive."""
    return Rule(
        name, columns, lambda value: ~value.between(low, high), f"({low}-{high})"
    )


@dataclass(frozen=True)
class RuleSet:
    """The business rules applied on top of a source's schema, the null exemptions and the delivery SLA."""

    rules: tuple[Rule, ...]
    exemptions: tuple[NullExemption, ...] = ()
    promise_minutes: int = DELIVERY_SLA_MINUTES

    def relaxed(self) -> "RuleSet":
        """Allow a null `delivered_at` on undelivered orders and a null `old_status` on a ticket's first event."""
        undelivered = NullExemption(
            "delivered_at", "order_status", (CANCELLED, REFUNDED)
        )
        return replace(
            self,
            exemptions=(
                *self.exemptions,
                undelivered,
                NullExemption("old_status", "new_status", (OPEN,)),
            ),
        )


@dataclass(frozen=True)
class Settings:
    """Configurable business rule patterns and bounds. Patterns must match the entire value; bounds are inclusive."""

    email_form: str = EMAIL_PATTERN
    phone_form: str = PHONE_PATTERN
    agent_phone_form: str = AGENT_PHONE_PATTERN
    min_rating: float = 0.0
    max_rating: float = 5.0
    min_rate: float = 0.0
    max_rate: float = 1.0
    min_amount: float = 0.0
    promise_minutes: int = DELIVERY_SLA_MINUTES

    @classmethod
    def read(cls, path: str) -> "Settings":
        """Load settings from a TOML file. Omitted settings keep their defaults; unknown ones raise TypeError."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def rule_set(self) -> RuleSet:
        """Build the rule set. Rejection reasons are reported in rule order, then column order."""
        rate_columns = ("on_time_rate", "cancel_rate", "resolution_rate")
        amount_columns = (
            "order_amount",
            "total_amount",
            "delivery_fee",
            "refund_amount",
            "discount_amount",
        )
        rules = (
            must_match("email_invalid", ("email", "agent_email"), self.email_form),
            must_match("phone_invalid", ("phone", "driver_phone"), self.phone_form),
            must_match("phone_invalid", ("agent_phone",), self.agent_phone_form),
            must_be_between(
                "rating_out_of_range", ("rating_avg",), self.min_rating, self.max_rating
            ),
            must_be_between(
                "rate_out_of_range", rate_columns, self.min_rate, self.max_rate
            ),
            Rule(
                "negative_amount", amount_columns, lambda value: value < self.min_amount
            ),
            Rule(
                "invalid_date",
                ("created_at", "signup_date", "hire_date"),
                lambda value: value.isNull(),
            ),
        )
        return RuleSet(rules, promise_minutes=self.promise_minutes)


STRICT_RULES = Settings().rule_set()
RELAXED_RULES = STRICT_RULES.relaxed()
