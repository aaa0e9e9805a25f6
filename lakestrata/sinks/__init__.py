"""Table writers: staged overwrite, checked append, single-file output and file manifests."""
