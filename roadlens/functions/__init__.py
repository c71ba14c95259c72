"""Column expressions shared by the jobs: time parsing, payload decoding,
zone normalisation and measure predicates.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
