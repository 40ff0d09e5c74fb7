"""Readers and writers for race tables and provider feeds."""
