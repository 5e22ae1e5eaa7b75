"""Synthetic test data and simple, unoptimized reference implementations for computing expected results."""
