"""Model fitting: many small models in parallel, or one large model across the cluster."""
