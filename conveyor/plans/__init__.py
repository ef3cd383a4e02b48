"""Job plans composed from the operators: the full enrichment job and the simple self-lookup job."""
