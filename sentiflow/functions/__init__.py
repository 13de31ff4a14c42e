"""Column expressions: text cleaning, word comparison and the tuple-literal codec."""
