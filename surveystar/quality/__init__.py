"""Data quality checks for every layer, detecting data that a load would drop, misparse or publish incorrectly."""
