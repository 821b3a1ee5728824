"""Loan-intake case, document and audit processing on Apache Spark."""

from caseflow.session import build_session
from caseflow.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
