"""Scheduled batch jobs for table maintenance. All are idempotent."""
