"""Batch jobs that write the warehouse: load, model, standardise, publish and update."""
