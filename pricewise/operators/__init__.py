"""DataFrame -> DataFrame building blocks of the pricing engine."""
