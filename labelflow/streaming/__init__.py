"""Structured Streaming jobs: restartable counts, manifests, scoring and upserts."""
