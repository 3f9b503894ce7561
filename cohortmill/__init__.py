"""Spark jobs that transform manually entered student records into a validated star-schema warehouse."""

__version__ = "0.1.0"
