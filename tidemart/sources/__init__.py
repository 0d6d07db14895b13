"""Readers for the raw topics and the dimension store."""
