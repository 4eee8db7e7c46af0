"""Readers for the exports and writers for the stored tables."""
