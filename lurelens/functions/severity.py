"""Severity levels and their ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticket priority for each severity, ordered from most to least severe.
TICKET_PRIORITIES = {
    "CRITICAL": "Highest",
    "HIGH": "High",
    "MEDIUM": "Medium",
    "LOW": "Low",
    "INFO": None,
}
UNKNOWN_SEVERITY_RANK = 99


def severity_rank(severity_col: str) -> Column:
    """Rank the named severity column from 0 (CRITICAL) to 4 (INFO), with 99 for any other value."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(TICKET_PRIORITIES)
    )
    return F.expr(
        f"CASE {severity_col} {when_clauses} ELSE {UNKNOWN_SEVERITY_RANK} END"
    )
