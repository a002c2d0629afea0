"""Customer churn modelling on Spark, from raw CSV extracts to promoted models and scores."""

__version__ = "0.1.0"
