"""Batch jobs that read from an input directory and publish to an output directory."""
