"""Batch jobs that compose operators, reading from and writing to a warehouse."""
