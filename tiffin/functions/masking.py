"""Hiding contact data, in columns of their own and inside free text."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# An address can only start where a run of its characters starts or the last match ended. Saying so
# keeps the search linear on long texts without an `@`.
EMAIL_SEARCH_PATTERN = (
    r"(?:\G|(?<![a-zA-Z0-9_.+-]))[a-zA-Z0-9_.+-]++@[a-zA-Z0-9-]++(?:\.[a-zA-Z0-9-]++)++"
)
PHONE_SEARCH_PATTERN = r"(?<![0-9])0(?:10|11|12|15)[0-9]{8}(?![0-9])"

_SHA256_BLOCK_BYTES = 64


def hmac_sha256(message: Column, secret: str) -> Column:
    """HMAC (RFC 2104) of a text, in hexadecimal, computed inside the JVM.

    The padded key is a literal of the query plan, so guard event logs as you guard the secret.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    key = secret.encode()
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner), 256)


def token(value: Column, purpose: str, secret: str) -> Column:
    """A stand-in that is equal for equal values. It has letters only, so it never looks like a phone."""
    digest = hmac_sha256(F.concat(F.lit(f"{purpose}:"), value), secret)
    return F.translate(digest, "0123456789", "ghijklmnop")


def mask_phone(phone: Column) -> Column:
    """The first three and last two digits, with a star for each digit between."""
    stars = F.repeat(F.lit("*"), F.length(phone) - 5)
    return F.concat(F.substring(phone, 1, 3), stars, F.substring(phone, -2, 2))
