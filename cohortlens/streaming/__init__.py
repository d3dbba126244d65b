"""Streaming jobs: tables kept current while exports keep arriving."""
from cohortlens.streaming.lapses import update_alerts

__all__ = [ "update_alerts"]
