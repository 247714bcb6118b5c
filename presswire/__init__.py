"""Spark analytics for a coded news-event feed.

Raw TAB-separated export files become a typed event table; events are
enriched with the publishing outlet's country and event-code labels; daily
trending topics and coverage tone by outlet country are computed in batch or
with Structured Streaming and published as JSON documents.
"""
