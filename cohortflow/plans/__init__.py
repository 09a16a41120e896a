"""Jobs built from the operators and sinks, and the reports that run them."""
