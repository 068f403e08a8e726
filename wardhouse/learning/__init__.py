"""Spark ML models trained on warehouse data: no-show risk, collection risk and patient segmentation."""
