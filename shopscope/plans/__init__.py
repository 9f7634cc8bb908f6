"""Composed jobs and the named queries that read a data folder."""
