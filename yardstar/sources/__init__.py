"""Feed readers and conformers."""
