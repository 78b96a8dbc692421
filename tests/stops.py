"""Fault injection helpers that crash a job once its data is written, just before or just after the commit."""

from unittest.mock import patch

from pricelens.sources.filesystem import StoragePath


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


def stopping_before_commit():
    return patch.object(
        StoragePath, "make_empty_file", side_effect=SimulatedCrash("stopped on purpose")
    )


def stopping_after_commit():
    write_marker = StoragePath.make_empty_file

    def write_marker_and_crash(path):
        write_marker(path)
        raise SimulatedCrash("stopped on purpose")

    return patch.object(StoragePath, "make_empty_file", write_marker_and_crash)
