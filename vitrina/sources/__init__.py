"""Readers and writers: fixed-schema tables, shared storage, versioned snapshots, feeds."""
