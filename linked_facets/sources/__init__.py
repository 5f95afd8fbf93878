"""Readers and writers for releases, staging files, stored tables, snapshots and scratch space."""
