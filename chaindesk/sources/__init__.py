"""Readers for the input tables and writers for the warehouse tables, outbox and decision log."""
