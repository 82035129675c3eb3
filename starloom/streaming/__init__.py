"""Structured Streaming jobs that update warehouse tables, applying each micro-batch exactly once."""
