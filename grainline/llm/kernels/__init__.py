"""Numerical kernels that run inside a task on one bounded chunk of a corpus."""
