"""DataFrame-to-DataFrame steps: entity splits, cleaning, exclusion, scoring, profiles, reports, sketches and models."""
