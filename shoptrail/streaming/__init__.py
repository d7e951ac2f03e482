"""Streaming jobs that keep warehouse tables up to date.

Each job takes a warehouse and a streaming DataFrame and returns the started query. Without an
``interval`` it processes all available data and stops; with one it keeps running. A job restarted
on the same warehouse resumes from its checkpoint.

Events can arrive weeks late and no event marks the end of a session, so no job uses a watermark:
every result equals the batch result over all rows seen so far.
"""
