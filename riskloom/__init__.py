"""Credit-risk feature engineering on Spark: build a model-ready matrix from loan histories."""

__version__ = "0.1.0"
