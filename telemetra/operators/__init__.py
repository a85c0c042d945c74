"""DataFrame -> DataFrame operators. Keys, rules and expressions are arguments,
so the same operators serve batch jobs, micro-batches and reports."""
