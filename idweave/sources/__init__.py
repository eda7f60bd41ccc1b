"""Readers for raw tables and landing files, and writers for stored tables."""
