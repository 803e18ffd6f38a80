"""Readers for stored tables, lookup files and topic streams, and the topic writer."""
