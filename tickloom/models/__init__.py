"""Model training, persistence and inference.

Models are shared across symbols and take scale-free inputs, so their size does not grow with the data.
"""
