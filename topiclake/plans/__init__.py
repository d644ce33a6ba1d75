"""Jobs and named analyses composed from the operators."""
