"""Structured Streaming versions of the loads and some reports, resumable from checkpoints.

Source rows can arrive days late and must not be dropped, so no job uses a watermark.
"""
