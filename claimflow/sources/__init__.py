"""Readers of landed files and the warehouse's table storage."""
