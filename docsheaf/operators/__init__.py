"""DataFrame-to-DataFrame transformations, independent of storage and file I/O."""
