"""Whole jobs: operators wired to tables in a folder."""
