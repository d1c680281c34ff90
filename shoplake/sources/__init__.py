"""Readers: warehouse tables, document indexes, text files and JDBC tables."""
