"""Batch jobs: each reads from given locations and publishes its outputs as one build."""
