"""The ``tickloom`` CLI, which exposes every job with options for its inputs, outputs and checkpoint."""
