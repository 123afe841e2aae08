"""Generic DataFrame operators: containment join, window and interval aggregation, quality tests."""
