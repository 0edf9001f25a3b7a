"""Numpy arithmetic that tasks apply to one bounded Arrow batch at a time."""
