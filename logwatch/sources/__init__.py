"""Readers and writers for topics, commit logs, tables and serving stores."""
