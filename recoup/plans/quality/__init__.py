"""Data quality: detect and repair source data gaps that cause missed claims."""
