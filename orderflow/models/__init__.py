"""Models trained on the order and payment archives."""
