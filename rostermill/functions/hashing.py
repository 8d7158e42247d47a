"""Content hashes and deterministic ids.

Ids of rows created by a job are hashes of what identifies them (an email, a
batch row), never random, so a job that is stopped and started again creates
the same ids and its anti-join appends stay idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_hash(a: Column, b: Column) -> Column:
    """Order-free identity of a lead pair: hex SHA-256 of 'smaller:larger' by text order."""
    return F.sha2(F.concat_ws(":", F.least(a, b), F.greatest(a, b)), 256)


def uuid_from_text(c: Column) -> Column:
    """A uuid-shaped lowercase id derived from the SHA-256 of the text."""
    h = F.sha2(c, 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def email_lead_id(email_normalized: Column) -> Column:
    """Id of a lead created for a new normalized email."""
    return uuid_from_text(F.concat(F.lit("lead:email:"), email_normalized))


def row_lead_id(batch_id: Column, row_number: Column) -> Column:
    """Id of a lead created for a staged row without email: fixed by (batch, row)."""
    return uuid_from_text(F.concat_ws(":", F.lit("lead:row"), batch_id, row_number.cast("string")))


def source_id(batch_id: Column, row_number: Column) -> Column:
    """Id of a provenance row: fixed by (batch, row), so appends can be retried."""
    return uuid_from_text(F.concat_ws(":", F.lit("source"), batch_id, row_number.cast("string")))
