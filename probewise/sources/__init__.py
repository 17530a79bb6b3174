"""Readers for the change log and side tables, batch and streaming."""
