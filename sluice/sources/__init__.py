"""Readers of the landing inventory, content, notifications and real files."""
