"""Readers of staged tables and landed payloads, and writers of warehouse tables."""
