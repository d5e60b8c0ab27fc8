"""Coded values of the log and profiles, and column-level helpers."""
