"""Loan default models and account segmentation, built on Spark MLlib."""
