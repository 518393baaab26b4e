"""Cover models: feature encoding, MLlib fits, scoring, metrics and saved bundles."""
