"""Preparing text for training language models: finding secrets, toxic
passages and near copies, mixing, sharding, scoring, encoding and formatting."""
