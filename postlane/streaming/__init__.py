"""Streaming jobs. Each starts and returns a query; use ``runner.await_all`` to wait for termination."""
