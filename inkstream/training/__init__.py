"""Synchronous data-parallel training: gradients, the optimiser, checkpoints and the training loop."""
