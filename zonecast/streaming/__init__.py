"""Structured Streaming jobs over the trip feed and the demand-request feed (``feed``)."""
