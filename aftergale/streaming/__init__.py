"""Structured Streaming jobs that update tables incrementally as records arrive.

Reports can arrive years late and must not be dropped, so no job sets a watermark. State is keyed by
unit and period or storm, never by individual record.
"""
