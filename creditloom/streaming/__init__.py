"""Structured Streaming jobs that process incoming ledger records.

Records can arrive years late and must not be dropped, so the jobs use no watermarks. Each job
stores its checkpoint alongside its warehouse tables and resumes from it. Writes are idempotent, so
a micro-batch replayed after a failure takes effect only once.
"""
