"""I/O for tables, CSV deliveries, directories, images, image hosts and the feature store."""
