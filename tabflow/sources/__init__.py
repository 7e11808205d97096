"""Readers and writers: fixed-schema tables, headed CSV, landed manifest lines."""
