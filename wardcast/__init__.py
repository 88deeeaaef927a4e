"""Build, validate and explain binary-outcome risk models on multi-site cohorts with Spark."""

__version__ = "0.1.0"
