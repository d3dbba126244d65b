"""Runnable jobs: each takes a session and the folder holding the study tables.

Every job reads the exports it needs with their declared schemas and returns a DataFrame;
jobs that publish tables write them under the output folder (see ``sources.tables``) and return
what they wrote, read back.
"""
