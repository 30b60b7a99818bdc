"""A Spark warehouse for vaccine (VAERS) and drug (FAERS) adverse-event reports."""

__version__ = "0.1.0"
