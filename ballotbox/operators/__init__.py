"""DataFrame-to-DataFrame operators; each serves batch jobs, and the counting ones streams too."""
