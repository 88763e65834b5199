"""Create the stored tables and load them from colleges' raw dumps."""

from rollbook.loading.catalogue import (
    admit_instructors,
    reserve_offering_ids,
    sync_courses,
)
from rollbook.loading.dumps import (
    conform_load,
    full_refresh,
    refresh_and_report,
    salvage_load,
)
from rollbook.loading.merging import merge_colleges

__all__ = [
    "admit_instructors",
    "conform_load",
    "full_refresh",
    "merge_colleges",
    "refresh_and_report",
    "reserve_offering_ids",
    "salvage_load",
    "sync_courses",
]
