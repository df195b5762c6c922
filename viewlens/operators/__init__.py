"""DataFrame transforms: layers, rankings, metrics, serving and analytics."""
