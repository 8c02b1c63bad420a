"""Structured Streaming jobs that keep warehouse tables up to date.

Each job takes streaming DataFrames and returns a ``DataStreamWriter`` with its checkpoint in the
warehouse; the caller sets the trigger and starts the query. Flight records can arrive weeks late
and must not be dropped, so no job sets a watermark. State that grows with flight volume is kept in
the target table; Spark's state store holds only state bounded by the number of dates or loads.
"""
