"""DataFrame operators: posts, tags, features, model, metrics, sketches and quality checks."""
