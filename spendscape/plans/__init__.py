"""Batch jobs that compose operators into end-to-end pipelines and write outputs and reports."""
