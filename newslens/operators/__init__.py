"""DataFrame -> DataFrame building blocks; each works on batch and streaming frames
unless its docstring says otherwise."""
