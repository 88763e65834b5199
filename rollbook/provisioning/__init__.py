"""Provision terms from term plans: offerings, instructors, sessions and cohorts."""

from rollbook.provisioning.cohorts import (
    append_cohorts,
    enroll_cohorts,
    seed_cohort_grades,
)
from rollbook.provisioning.offerings import (
    expand_sessions,
    offering_catalog,
    plan_offerings,
    repeat_offerings,
    round_robin_assign,
)
from rollbook.provisioning.plan_lines import commit_plan_lines
from rollbook.provisioning.prerequisites import resolve_prerequisites
from rollbook.provisioning.terms import provision_terms

__all__ = [
    "append_cohorts",
    "commit_plan_lines",
    "enroll_cohorts",
    "expand_sessions",
    "offering_catalog",
    "plan_offerings",
    "provision_terms",
    "repeat_offerings",
    "resolve_prerequisites",
    "round_robin_assign",
    "seed_cohort_grades",
]
