"""DataFrame-to-DataFrame operators over readings, the registry and raw feeds."""
