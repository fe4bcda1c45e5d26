"""Readers for feed downloads, metric snapshots and files."""
