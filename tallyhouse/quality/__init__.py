"""Data quality: reports on what cleansing changes or drops, and profiling of the raw feeds."""
