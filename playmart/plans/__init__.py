"""Jobs: the star-schema load, its checks, and reports over the listening log."""
