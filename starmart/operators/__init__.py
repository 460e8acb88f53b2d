"""Reusable DataFrame operators for dimensional warehouses."""
