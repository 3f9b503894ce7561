"""Readers and writers: workbooks, CSV, JDBC, stored tables and scratch space."""
