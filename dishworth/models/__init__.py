"""Distributed training and inference for encoders, word vectors and price models."""
