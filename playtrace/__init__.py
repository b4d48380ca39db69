"""playtrace: turn raw game-server logs into per-player behaviour segments with Spark.

The job structures log lines into records, attributes each record to the
players it concerns, sets aside and reports bad records, detects team play from
map entries and exits, and cuts each player's timeline into labelled segments:
personal play by grade, team play by map instance. Every step is a DataFrame
transformation of built-in Spark expressions, joins, windows and aggregates.
"""

from .profile import DEFAULT, LITERAL_PROFILE, Profile

__all__ = ["DEFAULT", "LITERAL_PROFILE", "Profile"]
