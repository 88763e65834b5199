"""Weekly timetable jobs: conflicts, student load, waitlists, resectioning and exam slots."""

from rollbook.timetable.clashes import (
    conflict_hotspots,
    exam_slots,
    instructor_conflicts,
)
from rollbook.timetable.occupancy import student_weekly_load, weekly_occupancy
from rollbook.timetable.resectioning import resection_students
from rollbook.timetable.sections import alternative_sections, waitlist_positions
from rollbook.timetable.waitlists import promote_waitlists

__all__ = [
    "alternative_sections",
    "conflict_hotspots",
    "exam_slots",
    "instructor_conflicts",
    "promote_waitlists",
    "resection_students",
    "student_weekly_load",
    "waitlist_positions",
    "weekly_occupancy",
]
