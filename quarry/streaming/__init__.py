"""Structured Streaming versions of the traffic and access-log reports."""
