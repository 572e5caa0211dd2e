"""Structured Streaming jobs for WebSocket messages, candle records, trades and dead letters.

The `start_*` functions take a streaming DataFrame and return the running query. Functions that take a session, a
landing directory and a lake process all available data, stop, and return their output table; rerunning them on the same
lake resumes from the checkpoint. Results are independent of micro-batch boundaries and restarts.
"""
