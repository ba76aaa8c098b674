"""Portfolio analytics operators: lazy ``DataFrame -> DataFrame`` functions."""
