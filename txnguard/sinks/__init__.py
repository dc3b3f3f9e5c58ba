"""Writers: CSV exports, manifests, catalog registration and a keyed merge table."""
