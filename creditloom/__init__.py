"""Spark credit-risk pipelines for a retail bank, from delimited extracts to default risk scores."""

from creditloom.cleaning.bank import Bank
from creditloom.features.feature_set import FeatureSet
from creditloom.session import build_session
from creditloom.storage.warehouse import Warehouse

__all__ = ["Bank", "FeatureSet", "Warehouse", "build_session"]
