"""Job runtime: session setup, shared scratch storage, parallel execution and failure isolation."""
