"""Data sources and storage: tables, file system access, replays and event generators."""
