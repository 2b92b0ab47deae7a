"""Incremental and streaming maintenance of the lake."""
