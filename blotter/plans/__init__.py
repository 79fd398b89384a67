"""Jobs over a dataset folder: each reads the tables it needs and composes operators."""
