"""Readers and writers: raw exports, landing files, web pages, warehouse tables."""
