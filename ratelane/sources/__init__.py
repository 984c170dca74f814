"""Read inputs, publish outputs and persist intermediate results on shared storage."""
