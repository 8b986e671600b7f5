"""Batch jobs and reports. They take their sources and sinks as arguments."""
