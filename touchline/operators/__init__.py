"""The models and analyses, one module per topic, all ``DataFrame -> DataFrame``."""
