"""Batch jobs that run operators, write their outputs and maintain persisted tables."""
