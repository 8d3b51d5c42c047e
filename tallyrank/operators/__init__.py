"""DataFrame -> DataFrame building blocks of the list jobs."""
