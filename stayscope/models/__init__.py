"""Models trained on warehouse data to complement the hand-written risk rules."""
