"""Table-level operators of the experiment analytics, one module per subject."""
