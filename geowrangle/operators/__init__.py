"""DataFrame -> DataFrame building blocks of the element pipeline."""
