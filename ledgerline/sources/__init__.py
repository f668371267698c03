"""Readers and writers: table folders, JSON array files, CSV exports, JDBC."""
