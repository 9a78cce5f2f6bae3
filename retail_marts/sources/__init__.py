"""Readers and writers: raw snapshots, delimited files, landed lines, lake tables, JDBC."""
