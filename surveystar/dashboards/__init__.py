"""Dashboard tables, computed from the star schema so that each joins only the dimensions it displays."""
