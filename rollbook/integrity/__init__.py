"""Data integrity: constraint audits, cascading deletes and student deduplication."""

from rollbook.integrity.audits import (
    audit_domain,
    audit_foreign_keys,
    audit_not_null,
    audit_primary_key,
    audit_row_rules,
    audit_unique,
    grade_anomalies,
    validate_load,
)
from rollbook.integrity.duplicates import merge_duplicate_students

__all__ = [
    "audit_domain",
    "audit_foreign_keys",
    "audit_not_null",
    "audit_primary_key",
    "audit_row_rules",
    "audit_unique",
    "grade_anomalies",
    "merge_duplicate_students",
    "validate_load",
]
