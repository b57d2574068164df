"""Restartable streaming loads and continuously maintained rating counts."""
