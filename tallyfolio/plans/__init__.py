"""Pipelines composed from operators, including the lazy ``Book`` and the jobs that write and maintain tables."""
