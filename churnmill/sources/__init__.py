"""Data sources and sinks: extracts, versioned tables, logs and the model registry."""
