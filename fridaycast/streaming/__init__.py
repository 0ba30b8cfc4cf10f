"""Structured Streaming counterparts of the refresh jobs."""
