"""Readers and writers for the paginated API, files, catalog tables and the serving database."""
