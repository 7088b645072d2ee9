"""Layer jobs (raw to Silver to Gold) and the named report queries over a raw root."""
