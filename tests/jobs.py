"""Lookup of each job's entry function by name, for tests."""

from ordercraft.catalog import job

__all__ = ["job"]
