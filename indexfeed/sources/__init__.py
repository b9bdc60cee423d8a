"""Read and write the landing folder, the stored tables and the catalog."""
