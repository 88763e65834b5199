"""Prerequisite graph analysis and student readiness checks."""

from rollbook.curriculum.readiness import (
    course_eligibility,
    prerequisite_effect,
    prerequisites_at_term_start,
    transitive_prerequisite_gaps,
)
from rollbook.curriculum.structure import (
    course_levels,
    curriculum_components,
    gateway_courses,
    prerequisite_closure,
    prerequisite_cycles,
)

__all__ = [
    "course_eligibility",
    "course_levels",
    "curriculum_components",
    "gateway_courses",
    "prerequisite_closure",
    "prerequisite_cycles",
    "prerequisite_effect",
    "prerequisites_at_term_start",
    "transitive_prerequisite_gaps",
]
