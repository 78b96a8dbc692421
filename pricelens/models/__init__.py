"""Models trained on listings and prices."""
