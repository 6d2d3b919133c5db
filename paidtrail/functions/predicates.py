"""Row predicates shared by the marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one unpaid medium: every other non-NULL medium counts as paid traffic.
ORGANIC_MEDIUM = "organic"
# CRM status that marks a won deal (a purchase).
PURCHASE_STATUS = 142
# The two ad platforms whose visits the cost-and-revenue reports credit.
AD_PLATFORM_SOURCES = ("vk", "yandex")


def is_paid(medium="medium", organic: str = ORGANIC_MEDIUM) -> Column:
    """A visit is paid when its medium is not NULL and not exactly 'organic'."""
    m = F.col(medium) if isinstance(medium, str) else medium
    return m.isNotNull() & (m != F.lit(organic))


def is_purchase(status="status_id", status_id: int = PURCHASE_STATUS) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s == F.lit(status_id)


def is_buyer(amount="amount") -> Column:
    """A buyer by amount: any non-NULL, non-zero amount (refunds included)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return a.isNotNull() & (a != 0)


def null_last_key(*cols) -> list[Column]:
    """Sort-key fields that order ``cols`` ascending with NULLs last inside a struct."""
    fields = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        fields.extend([col.isNull(), col])
    return fields
