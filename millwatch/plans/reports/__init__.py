"""Views and management reports over the stored tables."""
