"""The film catalogue load and its inspection jobs, composed from the operators."""
