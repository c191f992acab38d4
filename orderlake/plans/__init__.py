"""Jobs that read, transform and write tables, with steps ordered so that restarts are safe."""
