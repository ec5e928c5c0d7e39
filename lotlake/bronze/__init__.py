"""Bronze layer: assemble, validate, audit and migrate JSON snapshots."""
