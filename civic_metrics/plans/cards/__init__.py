"""Metrics for the electronic identity card rollout."""
