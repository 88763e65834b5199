"""Structured Streaming jobs on the change feed.

Changes can arrive weeks late and must not be dropped, so no job sets a watermark. Each job stores
its checkpoint in its `output_dir` and, when restarted with the same directory, resumes without
losing or duplicating output. Each job returns a snapshot of its table when the stream stops.
"""

from rollbook.streaming.activity import (
    stream_hourly_activity,
    stream_quick_drops,
    stream_registration_visits,
)
from rollbook.streaming.alerts import stream_clash_alerts, stream_prerequisite_alerts
from rollbook.streaming.feed import Feed
from rollbook.streaming.tables import (
    stream_capacity_status,
    stream_ingest_changes,
    stream_upsert_enrollments,
)

__all__ = [
    "Feed",
    "stream_capacity_status",
    "stream_clash_alerts",
    "stream_hourly_activity",
    "stream_ingest_changes",
    "stream_prerequisite_alerts",
    "stream_quick_drops",
    "stream_registration_visits",
    "stream_upsert_enrollments",
]
