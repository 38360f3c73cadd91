"""Comparisons across countries, subgroups and years, computed from raw panels."""
