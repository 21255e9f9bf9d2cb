"""Shared utilities for file operations, scratch storage, size checks and concurrent actions."""
