"""Schema-independent operators: integrity checks, relational operators, the HTML parse pass,
link following and shipping to workers. Each takes and returns DataFrames."""
