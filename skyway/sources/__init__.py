"""Readers for the raw inputs and writers for landing zones and snapshots."""
