"""Jobs and reports that wire the operators to a folder of input tables."""
