"""Ingest, refine, publish and analyse the daily portfolio files of stock indexes with Spark."""

from indexfeed.feed import DEFAULT_FEED, FeedSpec

__all__ = ["DEFAULT_FEED", "FeedSpec"]
