"""Command-line interface, with one command per streaming job, scheduled job and built-in query.

Each command is a plain function whose parameter names match entries in ``options``. Parameters
without a default are required.
"""
