"""Feed readers, normalisation to the common event schema, and result storage."""
