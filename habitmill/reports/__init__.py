"""Aggregate reports across all users: audience size, retention and message response.

Row counts are bounded by the number of calendar dates, as are the windows computed over those rows.
"""
