"""Readers for deliveries and staging tables, and writers for warehouse tables."""
