"""Runnable jobs.

Each job takes a session and the directory holding the input tables (plus keyword
parameters with the defaults a scheduled run uses), reads the tables, applies the
operators and returns the result as a lazy DataFrame. Jobs that publish or load
history also write their outputs under the session's storage root.
"""
