"""Column expressions shared by the operators: id parsing, tokenizers and byte decoding."""
