"""Reusable DataFrame operators over loan tables."""
