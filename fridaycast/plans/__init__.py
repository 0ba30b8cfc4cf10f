"""Batch jobs that maintain a workspace's tables, the weekly pipeline that orchestrates them, and related reports."""
