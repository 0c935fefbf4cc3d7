"""Composed jobs: cleaning, features, end-to-end runs and named queries."""
