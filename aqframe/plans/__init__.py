"""Named jobs: operators wired to stored tables, with their side outputs."""
