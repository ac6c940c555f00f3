"""Ingestion jobs for links, downloads, price files and station responses."""
