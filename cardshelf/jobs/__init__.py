"""Batch jobs that keep files, tables and the serving database up to date. All are safe to rerun."""
