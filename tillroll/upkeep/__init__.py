"""Maintenance jobs that clean and update the stored documents and their derived tables."""
