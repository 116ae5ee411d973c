"""Readers for the raw tables, the user dimension and the message topics."""
