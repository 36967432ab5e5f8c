"""Structured Streaming jobs: continuous ingestion of rating files, live
item and user profiles, and refreshed mean and effects.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
from its last committed micro-batch, and its sink writes are idempotent, so a
micro-batch replayed after a failure does not count anything twice."""
