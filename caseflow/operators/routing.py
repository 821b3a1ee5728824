"""Processor routing and quotas for the document extraction service."""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, when

IDENTITY_TYPES = ("drivers_license", "passport")


class Quota(NamedTuple):
    """The service's request and page limits per ``period``."""

    requests: int
    pages: int
    period: timedelta = timedelta(minutes=1)

    def usage(self) -> Column:
        """Return the fraction of the quota used by a row's ``requests`` or ``pages``, whichever is higher."""
        return greatest(col("requests") / self.requests, col("pages") / self.pages)


STANDARD_QUOTA = Quota(requests=15, pages=60)
ADVANCED_QUOTA = Quota(requests=600, pages=600)


def is_identity_document() -> Column:
    """Return whether a row's ``document_type`` is an identity document type."""
    return col("document_type").isin(*IDENTITY_TYPES)


def processor() -> Column:
    """Return the processor name: ``identity`` for identity documents, ``form`` for all other or unknown types."""
    return when(is_identity_document(), "identity").otherwise("form")
