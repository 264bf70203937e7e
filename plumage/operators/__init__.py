"""DataFrame-to-DataFrame operators: shares, validation, schema, sampling, forests."""
