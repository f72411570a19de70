"""Engagement analytics for AI projects in public code-hosting activity archives, on Spark."""
