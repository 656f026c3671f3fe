"""Reusable row operators over the measurement table: snapshots, windows, ordering."""
