"""Reports on media performance, audiences, viewing behaviour and engagement curves."""
