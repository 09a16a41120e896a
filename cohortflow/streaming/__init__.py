"""Structured Streaming versions of the monitoring and curation jobs.

Every job reads a folder of landing files as a stream, checkpoints its
progress and state under a given folder, and can be stopped and restarted at
any point without losing or repeating rows.
"""
