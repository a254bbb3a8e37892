"""Table operators: `DataFrame` transformations that do not read files or the system clock."""
