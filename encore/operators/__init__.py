"""DataFrame operators of the event model."""
