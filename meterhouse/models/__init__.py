"""Learned jobs: theft scores, stolen energy, usage classes, load profiles and forecasts."""
