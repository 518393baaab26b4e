"""Incremental landing: streamed plays, a streamed market consensus, and schedule upserts.

Each job records its progress (Structured Streaming checkpoints, or commit
markers for batch upserts) in a folder the caller names, so a stopped run
resumes where it stopped, and every write is idempotent per batch, so a
replayed batch changes nothing.
"""
