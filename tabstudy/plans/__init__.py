"""End-to-end jobs and named queries built from the operators."""
