"""Readers, writers and declared schemas of the retail sources and lake tables."""
