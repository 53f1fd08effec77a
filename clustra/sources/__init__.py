"""Readers and parsers for the text exports and line tables that feed the jobs."""
