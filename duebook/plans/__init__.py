"""Idempotent batch jobs that read stored inputs, apply operators and publish outputs."""
