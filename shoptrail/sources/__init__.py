"""Data sources and sinks: source tables, the event topic and the warehouse."""
