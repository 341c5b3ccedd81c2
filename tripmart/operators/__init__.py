"""DataFrame-to-DataFrame steps: cleaning, dimensions, quality checks, audit and analyses."""
