"""Payment-behaviour analytics and late-payment models for fleet billing, on Spark."""

__version__ = "0.2.0"
