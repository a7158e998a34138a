"""Storage layer: the versioned result store and scratch space in the shared checkpoint directory."""
