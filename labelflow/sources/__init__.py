"""Readers and writers: raw exports, image-file scans, class-folder layouts,
bundles and summaries."""
