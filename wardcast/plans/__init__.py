"""End-to-end jobs that chain the operators and publish their results."""
