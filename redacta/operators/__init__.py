"""DataFrame operators: each takes and returns DataFrames and declares its plan lazily."""
