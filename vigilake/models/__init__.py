"""Repair rules and entity models for vaccine (VAERS) and drug (FAERS) reports."""
