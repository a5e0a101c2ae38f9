"""The borrower fingerprint.

Raw extracts carry no borrower id, so a borrower is identified by nine of their
attributes. The key is a SHA-256 over those attributes joined with '||', in the
order below, skipping NULLs (so sets that differ only in where a NULL sits share
a key). Income is written with exactly two decimals so the key does not depend
on how a reader happened to print the number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.values import money_text

# The attributes hashed into the borrower key, in hashing order.
MEMBER_KEY_ATTRIBUTES = [
    "emp_title",
    "emp_length",
    "home_ownership",
    "annual_inc",
    "zip_code",
    "addr_state",
    "grade",
    "sub_grade",
    "verification_status",
]

KEY_SEPARATOR = "||"


def packed(key: str) -> Column:
    """A borrower key in about half its bytes, for shuffles that move very many.

    Fingerprints become their 32 bytes. Any other text keeps its own; the first byte tells which.
    """
    return F.expr(packed_sql(key))


def packed_sql(key: str) -> str:
    """``packed`` as SQL text, for views."""
    return (f"CASE WHEN {key} RLIKE '^[0-9a-f]{{64}}$' THEN unhex(concat('01', {key})) "
            f"ELSE concat(unhex('00'), encode({key}, 'UTF-8')) END")


def unpacked(key: str) -> Column:
    """The borrower key that ``packed`` was given."""
    return F.expr(unpacked_sql(key))


def unpacked_sql(key: str) -> str:
    """``unpacked`` as SQL text, for views."""
    return (f"CASE WHEN substring({key}, 1, 1) = unhex('01') THEN lower(hex(substring({key}, 2))) "
            f"ELSE decode(substring({key}, 2), 'UTF-8') END")


def member_key() -> Column:
    """Lower-case hex SHA-256 of the nine borrower attributes of a raw row."""
    parts = [
        money_text("annual_inc") if name == "annual_inc" else F.col(name)
        for name in MEMBER_KEY_ATTRIBUTES
    ]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)
