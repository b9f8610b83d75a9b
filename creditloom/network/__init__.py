"""Credit risk contagion between accounts linked by shared holders."""
