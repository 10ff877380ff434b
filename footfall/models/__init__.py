"""Models trained on access events: request outcomes, traffic and client behaviour."""
