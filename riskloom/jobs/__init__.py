"""Batch jobs that execute the plans and persist the results. Every job is safe to rerun."""
