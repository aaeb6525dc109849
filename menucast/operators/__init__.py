"""Relational and model-fitting operators over DataFrames."""
