"""Rollbook: Spark jobs for university registry reporting, data loading and integrity checks."""

from rollbook.plans.editing import guard_edits
from rollbook.session import build_session
from rollbook.sources.registry import Registry, open_registries, open_registry
from rollbook.sources.releases import Release, latest_release

__all__ = [
    "Registry",
    "Release",
    "build_session",
    "guard_edits",
    "latest_release",
    "open_registries",
    "open_registry",
]
