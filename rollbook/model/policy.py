"""Academic policy constants used by reports and loads."""

from datetime import datetime

# Valid enrollment statuses.
ENROLLED = "enrolled"
COMPLETED = "completed"
DROPPED = "dropped"
STATUSES = (ENROLLED, COMPLETED, DROPPED)

# The grading scale, the pass mark, and the minimum grade for each letter; anything lower is an F.
LOWEST_GRADE = 0
HIGHEST_GRADE = 100
PASS_MARK = 60
LETTER_THRESHOLDS = {"A": 90, "B": 80, "C": 70, "D": 60}
FAILING_LETTER = "F"

# Grade points per letter, used to compute GPA.
LETTER_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}

# Default load time: the start of the 2025 intake.
INTAKE_TIME = datetime(2025, 7, 1)

# Capacity status labels, and the number of free seats at which an offering counts as nearly full.
FULL = "AT/OVER CAPACITY"
NEARLY_FULL = "NEAR CAPACITY"
HAS_ROOM = "OK"
NEAR_MARGIN = 2

# Default capacities if the plan omits one: for adding one offering, and for provisioning a term.
ADDED_OFFERING_CAPACITY = 25
PROVISIONED_CAPACITY = 22

# Standard weekly schedule: 90-minute meetings on Tuesday and Wednesday or on Thursday and Friday,
# starting at 10:00 or at 14:00. Times are seconds since midnight.
EARLY_WEEK_DAYS = (2, 3)
LATE_WEEK_DAYS = (4, 5)
MORNING_START = 10 * 3600
AFTERNOON_START = 14 * 3600
MEETING_SECONDS = 90 * 60
